WITH v AS (
  SELECT date, new_cases AS x FROM typed_panel WHERE date IS NOT NULL AND new_cases > 0
), s AS (
  SELECT date, count(x) AS n, avg(x) AS mean, median(x) AS median, min(x) AS min, max(x) AS max,
         stddev_samp(x) AS std FROM v GROUP BY date
)
SELECT s.date, n, mean, median, min, max, std, avg(abs(v.x - s.mean)) AS mad
FROM s JOIN v ON v.date = s.date
GROUP BY s.date, n, mean, median, min, max, std
