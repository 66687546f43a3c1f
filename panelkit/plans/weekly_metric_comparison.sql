WITH offsets AS (
  SELECT CAST(j AS INTEGER) AS "offset", CAST(DATE '2020-09-06' + INTERVAL (7 * j) DAY AS DATE) AS date
  FROM range(-2, 3) t(j)
), v AS (
  SELECT o."offset", p.total_deaths AS x
  FROM typed_panel p JOIN offsets o ON p.date = o.date
  WHERE p.total_deaths > 0
), s AS (
  SELECT "offset", count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
         quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS p75, max(x) AS max
  FROM v WHERE x IS NOT NULL GROUP BY "offset"
), m AS (
  SELECT v."offset", avg(abs(v.x - s.mean)) AS mad FROM v JOIN s USING ("offset")
  WHERE v.x IS NOT NULL GROUP BY v."offset"
)
SELECT o."offset", o.date, coalesce(s.n, 0) AS n, s.mean, s.std, s.min, s.p25, s.median, s.p75,
       s.max, m.mad
FROM offsets o LEFT JOIN s USING ("offset") LEFT JOIN m USING ("offset")
ORDER BY o."offset"
