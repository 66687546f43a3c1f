WITH snap AS (
  SELECT location,
    max({'d': date, 'v': iso_code}) FILTER (WHERE iso_code IS NOT NULL).v AS iso_code,
    max({'d': date, 'v': continent}) FILTER (WHERE continent IS NOT NULL).v AS continent,
    max({'d': date, 'v': total_cases_per_million}) FILTER (WHERE total_cases_per_million IS NOT NULL).v AS total_cases_per_million,
    max({'d': date, 'v': total_deaths_per_million}) FILTER (WHERE total_deaths_per_million IS NOT NULL).v AS total_deaths_per_million,
    max({'d': date, 'v': gdp_per_capita}) FILTER (WHERE gdp_per_capita IS NOT NULL).v AS gdp_per_capita,
    max({'d': date, 'v': human_development_index}) FILTER (WHERE human_development_index IS NOT NULL).v AS human_development_index,
    max({'d': date, 'v': aged_65_older}) FILTER (WHERE aged_65_older IS NOT NULL).v AS aged_65_older,
    max({'d': date, 'v': population_density}) FILTER (WHERE population_density IS NOT NULL).v AS population_density
  FROM typed_panel WHERE date IS NOT NULL GROUP BY location
)
SELECT location,
  coalesce(total_cases_per_million, median(total_cases_per_million) OVER ()) AS total_cases_per_million,
  coalesce(total_deaths_per_million, median(total_deaths_per_million) OVER ()) AS total_deaths_per_million,
  coalesce(gdp_per_capita, median(gdp_per_capita) OVER ()) AS gdp_per_capita,
  coalesce(human_development_index, median(human_development_index) OVER ()) AS human_development_index,
  coalesce(aged_65_older, median(aged_65_older) OVER ()) AS aged_65_older,
  coalesce(population_density, median(population_density) OVER ()) AS population_density
FROM snap
