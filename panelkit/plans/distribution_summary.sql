WITH v AS (
  SELECT total_cases AS x FROM typed_panel WHERE date = DATE '2021-03-07' AND total_cases > 0
), s AS (
  SELECT count(x) AS n, avg(x) AS mean, median(x) AS median, min(x) AS min, max(x) AS max,
         stddev_samp(x) AS std FROM v
)
SELECT n, mean, median, min, max, std,
       (SELECT avg(abs(x - s.mean)) FROM v) AS mad
FROM s
