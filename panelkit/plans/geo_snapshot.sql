WITH scaled AS (
  SELECT iso_code, location,
         coalesce(total_cases, 0) / coalesce(nullif(population, 0), 1) * 1000000 AS c,
         coalesce(total_deaths, 0) / coalesce(nullif(population, 0), 1) * 1000000 AS d
  FROM typed_panel WHERE date = DATE '2021-03-07'
)
SELECT iso_code, location,
       CASE WHEN c > -1 THEN ln(1 + c) END AS log_total_cases,
       CASE WHEN d > -1 THEN ln(1 + d) END AS log_total_deaths
FROM scaled
