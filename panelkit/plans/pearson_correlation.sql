WITH p AS (
  SELECT total_cases_per_million AS a, human_development_index AS b FROM typed_panel
  WHERE date = DATE '2021-03-07' AND total_cases_per_million IS NOT NULL
    AND human_development_index IS NOT NULL
)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_pop(a) > 0 AND stddev_pop(b) > 0
            THEN covar_pop(a, b) / (stddev_pop(a) * stddev_pop(b)) END AS r
FROM p
