-- The typed panel in DuckDB: missing tokens become NULL, exact yyyy-MM-dd
-- dates parse, decimal-number text becomes a finite double, other text NULL.
typed_panel AS (
  SELECT
    CASE WHEN iso_code IN (@TOKENS@) THEN NULL ELSE iso_code END AS iso_code,
    CASE WHEN continent IN (@TOKENS@) THEN NULL ELSE continent END AS continent,
    CASE WHEN location IN (@TOKENS@) THEN NULL ELSE location END AS location,
    CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
         THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
    @NUM:total_cases@, @NUM:new_cases@, @NUM:total_deaths@, @NUM:new_deaths@,
    @NUM:total_cases_per_million@, @NUM:new_cases_per_million@,
    @NUM:total_deaths_per_million@, @NUM:new_deaths_per_million@,
    @NUM:reproduction_rate@, @NUM:icu_patients@, @NUM:hosp_patients@,
    @NUM:total_tests@, @NUM:new_tests@, @NUM:positive_rate@, @NUM:tests_per_case@,
    CASE WHEN tests_units IN (@TOKENS@) THEN NULL ELSE tests_units END AS tests_units,
    @NUM:total_vaccinations@, @NUM:people_vaccinated@, @NUM:people_fully_vaccinated@,
    @NUM:new_vaccinations@, @NUM:vaccinations_per_hundred@,
    @NUM:people_fully_vaccinated_per_hundred@,
    @NUM:population@, @NUM:population_density@, @NUM:gdp_per_capita@,
    @NUM:aged_65_older@, @NUM:human_development_index@
  FROM @SOURCE@
)
