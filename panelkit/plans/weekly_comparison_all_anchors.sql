WITH anchors AS (
  SELECT DISTINCT date AS anchor FROM typed_panel WHERE date IS NOT NULL AND dayofweek(date) = 0
), grid AS (
  SELECT anchor, CAST(j AS INTEGER) AS "offset", CAST(anchor + INTERVAL (7 * j) DAY AS DATE) AS date
  FROM anchors, range(-2, 3) t(j)
), v AS (
  SELECT date, new_cases / nullif(population, 0) * 1000000 AS x
  FROM typed_panel WHERE date IS NOT NULL AND continent IS NOT NULL AND new_cases > 0
), s AS (
  SELECT date, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
         quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS p75, max(x) AS max
  FROM v WHERE x IS NOT NULL GROUP BY date
), m AS (
  SELECT v.date, avg(abs(v.x - s.mean)) AS mad FROM v JOIN s USING (date)
  WHERE v.x IS NOT NULL GROUP BY v.date
)
SELECT g.anchor, g."offset", g.date, coalesce(s.n, 0) AS n, s.mean, s.std, s.min, s.p25,
       s.median, s.p75, s.max, m.mad
FROM grid g LEFT JOIN s USING (date) LEFT JOIN m USING (date)
ORDER BY g.anchor, g."offset"
