-- The merged panel with one name and continent per code, and attributes filled from the nearest row.
WITH named AS (
  SELECT iso_code, arg_max(location, date) FILTER (location IS NOT NULL) AS location,
         arg_max(continent, date) FILTER (continent IS NOT NULL) AS continent
  FROM merged_panel WHERE iso_code IN (SELECT iso_code FROM typed_panel WHERE iso_code IS NOT NULL) GROUP BY iso_code
), units AS (
  SELECT iso_code, continent, CASE WHEN count(*) OVER (PARTITION BY location) > 1 THEN location || ' (' || iso_code || ')' ELSE location END AS location
  FROM named
)
SELECT m.iso_code,
       u.continent,
       u.location,
       m.date,
       m.total_cases,
       m.new_cases,
       m.total_deaths,
       m.new_deaths,
       m.total_cases_per_million,
       m.new_cases_per_million,
       m.total_deaths_per_million,
       m.new_deaths_per_million,
       m.reproduction_rate,
       m.icu_patients,
       m.hosp_patients,
       m.total_tests,
       m.new_tests,
       m.positive_rate,
       m.tests_per_case,
       m.tests_units,
       m.total_vaccinations,
       m.people_vaccinated,
       m.people_fully_vaccinated,
       m.new_vaccinations,
       m.vaccinations_per_hundred,
       m.people_fully_vaccinated_per_hundred,
       coalesce(last_value(m.population IGNORE NULLS) OVER (PARTITION BY m.iso_code ORDER BY m.date ROWS UNBOUNDED PRECEDING),
                first_value(m.population IGNORE NULLS) OVER (PARTITION BY m.iso_code ORDER BY m.date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS population,
       coalesce(last_value(m.population_density IGNORE NULLS) OVER (PARTITION BY m.iso_code ORDER BY m.date ROWS UNBOUNDED PRECEDING),
                first_value(m.population_density IGNORE NULLS) OVER (PARTITION BY m.iso_code ORDER BY m.date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS population_density,
       coalesce(last_value(m.gdp_per_capita IGNORE NULLS) OVER (PARTITION BY m.iso_code ORDER BY m.date ROWS UNBOUNDED PRECEDING),
                first_value(m.gdp_per_capita IGNORE NULLS) OVER (PARTITION BY m.iso_code ORDER BY m.date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS gdp_per_capita,
       coalesce(last_value(m.aged_65_older IGNORE NULLS) OVER (PARTITION BY m.iso_code ORDER BY m.date ROWS UNBOUNDED PRECEDING),
                first_value(m.aged_65_older IGNORE NULLS) OVER (PARTITION BY m.iso_code ORDER BY m.date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS aged_65_older,
       coalesce(last_value(m.human_development_index IGNORE NULLS) OVER (PARTITION BY m.iso_code ORDER BY m.date ROWS UNBOUNDED PRECEDING),
                first_value(m.human_development_index IGNORE NULLS) OVER (PARTITION BY m.iso_code ORDER BY m.date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS human_development_index
FROM merged_panel m JOIN units u ON m.iso_code = u.iso_code
