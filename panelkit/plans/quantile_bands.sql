WITH v AS (
  SELECT date, total_cases / nullif(population, 0) * 1000000 AS x
  FROM typed_panel
  WHERE date IS NOT NULL AND continent IS NOT NULL AND total_cases > 0 AND population IS NOT NULL
), s AS (
  SELECT date, avg(x) AS mean, coalesce(stddev_samp(x), 0) AS std,
         quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.9) AS pq
  FROM v WHERE x IS NOT NULL GROUP BY date
)
SELECT date, mean, std, greatest(mean - std, 0) AS lower, mean + std AS upper, p25, median, p75, pq
FROM s ORDER BY date
