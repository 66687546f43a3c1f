WITH subject AS (
  SELECT min(iso_code) AS code FROM typed_panel WHERE date IS NOT NULL
)
SELECT date,
       coalesce(total_cases, 0) / coalesce(nullif(population, 0), 1) * 1000000 AS total_cases,
       coalesce(total_deaths, 0) / coalesce(nullif(population, 0), 1) * 1000000 AS total_deaths
FROM typed_panel WHERE iso_code = (SELECT code FROM subject)
ORDER BY date NULLS LAST
