WITH offsets AS (
  SELECT CAST(j AS INTEGER) AS "offset", CAST(DATE '2020-09-06' + INTERVAL (7 * j) DAY AS DATE) AS date
  FROM range(-2, 3) t(j)
), v AS (
  SELECT o."offset", o.date, p.iso_code, p.location, p.total_deaths AS x
  FROM typed_panel p JOIN offsets o ON p.date = o.date WHERE p.total_deaths > 0
), f AS (
  SELECT "offset", quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY "offset"
)
SELECT v."offset", v.date, v.iso_code, v.location, v.x AS value,
       (v.x < f.q1 - 1.5 * (f.q3 - f.q1)) OR (v.x > f.q3 + 1.5 * (f.q3 - f.q1)) AS is_outlier
FROM v JOIN f USING ("offset")
