-- Pearson's r between a week's cases and the deaths some weeks later, for each lag.
WITH weekly AS (
  SELECT iso_code, date_trunc('week', date)::DATE AS week, sum(new_cases) AS cases, sum(new_deaths) AS deaths
  FROM merged_panel GROUP BY 1, 2
), lags AS (
  SELECT iso_code, CAST(lag AS INTEGER) AS lag FROM (SELECT DISTINCT iso_code FROM merged_panel), range(9) r(lag)
), found AS (
  SELECT l.iso_code, l.lag, count(d.deaths) AS weeks,
         CASE WHEN count(d.deaths) > 1 AND min(c.cases) FILTER (d.deaths IS NOT NULL) < max(c.cases) FILTER (d.deaths IS NOT NULL)
                   AND min(d.deaths) < max(d.deaths) THEN corr(c.cases, d.deaths) END AS correlation
  FROM lags l
  LEFT JOIN weekly c ON c.iso_code IS NOT DISTINCT FROM l.iso_code AND c.cases IS NOT NULL
  LEFT JOIN weekly d ON d.iso_code IS NOT DISTINCT FROM l.iso_code AND d.week = c.week + 7 * l.lag AND d.deaths IS NOT NULL
  GROUP BY l.iso_code, l.lag
)
SELECT iso_code, lag, weeks, correlation, coalesce(lag = min(lag) FILTER (correlation >= top - 1e-9) OVER (PARTITION BY iso_code), false) AS is_best
FROM (SELECT *, max(correlation) OVER (PARTITION BY iso_code) AS top FROM found)
