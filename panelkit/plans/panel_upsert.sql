-- Latest version per (iso_code, date): corrections first, then delivery time,
-- delivery id and the typed values in table order (nulls lowest).
WITH versions AS (
  SELECT iso_code, continent, location, date, total_cases, new_cases, total_deaths, new_deaths, total_cases_per_million, new_cases_per_million, total_deaths_per_million, new_deaths_per_million, reproduction_rate, icu_patients, hosp_patients, total_tests, new_tests, positive_rate, tests_per_case, tests_units, total_vaccinations, people_vaccinated, people_fully_vaccinated, new_vaccinations, vaccinations_per_hundred, people_fully_vaccinated_per_hundred, population, population_density, gdp_per_capita, aged_65_older, human_development_index, 'panel' AS source, CAST(NULL AS BIGINT) AS delivery_id,
         CAST(NULL AS TIMESTAMP) AS delivered_at
  FROM typed_panel WHERE date IS NOT NULL
  UNION ALL
  SELECT iso_code, continent, location, date, total_cases, new_cases, total_deaths, new_deaths, total_cases_per_million, new_cases_per_million, total_deaths_per_million, new_deaths_per_million, reproduction_rate, icu_patients, hosp_patients, total_tests, new_tests, positive_rate, tests_per_case, tests_units, total_vaccinations, people_vaccinated, people_fully_vaccinated, new_vaccinations, vaccinations_per_hundred, people_fully_vaccinated_per_hundred, population, population_density, gdp_per_capita, aged_65_older, human_development_index, 'correction' AS source, delivery_id, delivered_at
  FROM typed_corrections WHERE date IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY iso_code, date
    ORDER BY source = 'correction' DESC, delivered_at DESC NULLS LAST, delivery_id DESC NULLS LAST,
           continent DESC NULLS LAST,
           location DESC NULLS LAST,
           total_cases DESC NULLS LAST,
           new_cases DESC NULLS LAST,
           total_deaths DESC NULLS LAST,
           new_deaths DESC NULLS LAST,
           total_cases_per_million DESC NULLS LAST,
           new_cases_per_million DESC NULLS LAST,
           total_deaths_per_million DESC NULLS LAST,
           new_deaths_per_million DESC NULLS LAST,
           reproduction_rate DESC NULLS LAST,
           icu_patients DESC NULLS LAST,
           hosp_patients DESC NULLS LAST,
           total_tests DESC NULLS LAST,
           new_tests DESC NULLS LAST,
           positive_rate DESC NULLS LAST,
           tests_per_case DESC NULLS LAST,
           tests_units DESC NULLS LAST,
           total_vaccinations DESC NULLS LAST,
           people_vaccinated DESC NULLS LAST,
           people_fully_vaccinated DESC NULLS LAST,
           new_vaccinations DESC NULLS LAST,
           vaccinations_per_hundred DESC NULLS LAST,
           people_fully_vaccinated_per_hundred DESC NULLS LAST,
           population DESC NULLS LAST,
           population_density DESC NULLS LAST,
           gdp_per_capita DESC NULLS LAST,
           aged_65_older DESC NULLS LAST,
           human_development_index DESC NULLS LAST) AS rn
  FROM versions
)
SELECT iso_code, continent, location, date, total_cases, new_cases, total_deaths, new_deaths, total_cases_per_million, new_cases_per_million, total_deaths_per_million, new_deaths_per_million, reproduction_rate, icu_patients, hosp_patients, total_tests, new_tests, positive_rate, tests_per_case, tests_units, total_vaccinations, people_vaccinated, people_fully_vaccinated, new_vaccinations, vaccinations_per_hundred, people_fully_vaccinated_per_hundred, population, population_density, gdp_per_capita, aged_65_older, human_development_index, source, delivery_id, delivered_at FROM ranked WHERE rn = 1
