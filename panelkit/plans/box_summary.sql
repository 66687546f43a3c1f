WITH offsets AS (
  SELECT CAST(j AS INTEGER) AS "offset", CAST(DATE '2020-09-06' + INTERVAL (7 * j) DAY AS DATE) AS date
  FROM range(-2, 3) t(j)
), v AS (
  SELECT o."offset", o.date, p.total_deaths AS x
  FROM typed_panel p JOIN offsets o ON p.date = o.date WHERE p.total_deaths > 0
), s AS (
  SELECT "offset", date, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3, avg(x) AS mean, stddev_samp(x) AS std
  FROM v GROUP BY "offset", date
), f AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM s
)
SELECT f."offset", f.date, f.n, f.q1, f.median, f.q3,
       min(v.x) FILTER (WHERE v.x >= f.lo_f) AS lower_whisker,
       max(v.x) FILTER (WHERE v.x <= f.hi_f) AS upper_whisker,
       f.mean, f.std, count(*) FILTER (WHERE v.x < f.lo_f OR v.x > f.hi_f) AS n_outliers
FROM f JOIN v USING ("offset")
GROUP BY f."offset", f.date, f.n, f.q1, f.median, f.q3, f.mean, f.std
ORDER BY f."offset"
