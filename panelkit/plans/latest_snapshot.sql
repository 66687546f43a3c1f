WITH dated AS (SELECT * FROM typed_panel WHERE date IS NOT NULL)
SELECT location,
  max({'d': CASE WHEN iso_code IS NOT NULL THEN date END, 'v': iso_code}) FILTER (WHERE iso_code IS NOT NULL).v AS iso_code,
  max({'d': date, 'v': continent}) FILTER (WHERE continent IS NOT NULL).v AS continent,
  max({'d': date, 'v': total_cases_per_million}) FILTER (WHERE total_cases_per_million IS NOT NULL).v AS total_cases_per_million,
  max({'d': date, 'v': total_deaths_per_million}) FILTER (WHERE total_deaths_per_million IS NOT NULL).v AS total_deaths_per_million,
  max({'d': date, 'v': gdp_per_capita}) FILTER (WHERE gdp_per_capita IS NOT NULL).v AS gdp_per_capita,
  max({'d': date, 'v': human_development_index}) FILTER (WHERE human_development_index IS NOT NULL).v AS human_development_index,
  max({'d': date, 'v': aged_65_older}) FILTER (WHERE aged_65_older IS NOT NULL).v AS aged_65_older,
  max({'d': date, 'v': population_density}) FILTER (WHERE population_density IS NOT NULL).v AS population_density,
  max({'d': date, 'v': people_fully_vaccinated_per_hundred}) FILTER (WHERE people_fully_vaccinated_per_hundred IS NOT NULL).v AS people_fully_vaccinated_per_hundred,
  max({'d': date, 'v': new_cases_per_million}) FILTER (WHERE new_cases_per_million IS NOT NULL).v AS new_cases_per_million,
  max({'d': date, 'v': new_deaths_per_million}) FILTER (WHERE new_deaths_per_million IS NOT NULL).v AS new_deaths_per_million,
  max({'d': date, 'v': population}) FILTER (WHERE population IS NOT NULL).v AS population
FROM dated GROUP BY location
