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
),
kept AS (SELECT * FROM snap WHERE total_cases_per_million IS NOT NULL AND total_deaths_per_million IS NOT NULL AND gdp_per_capita IS NOT NULL AND human_development_index IS NOT NULL AND aged_65_older IS NOT NULL AND population_density IS NOT NULL),
feat AS (
  SELECT location, iso_code, continent, total_cases_per_million, total_deaths_per_million, gdp_per_capita, human_development_index, aged_65_older, population_density,
    CASE WHEN stddev_pop(total_cases_per_million) OVER () > 0 THEN (total_cases_per_million - avg(total_cases_per_million) OVER ()) / stddev_pop(total_cases_per_million) OVER () ELSE 0.0 END AS z_total_cases_per_million,
    CASE WHEN stddev_pop(total_deaths_per_million) OVER () > 0 THEN (total_deaths_per_million - avg(total_deaths_per_million) OVER ()) / stddev_pop(total_deaths_per_million) OVER () ELSE 0.0 END AS z_total_deaths_per_million,
    CASE WHEN stddev_pop(gdp_per_capita) OVER () > 0 THEN (gdp_per_capita - avg(gdp_per_capita) OVER ()) / stddev_pop(gdp_per_capita) OVER () ELSE 0.0 END AS z_gdp_per_capita,
    CASE WHEN stddev_pop(human_development_index) OVER () > 0 THEN (human_development_index - avg(human_development_index) OVER ()) / stddev_pop(human_development_index) OVER () ELSE 0.0 END AS z_human_development_index,
    CASE WHEN stddev_pop(aged_65_older) OVER () > 0 THEN (aged_65_older - avg(aged_65_older) OVER ()) / stddev_pop(aged_65_older) OVER () ELSE 0.0 END AS z_aged_65_older,
    CASE WHEN stddev_pop(population_density) OVER () > 0 THEN (population_density - avg(population_density) OVER ()) / stddev_pop(population_density) OVER () ELSE 0.0 END AS z_population_density
  FROM kept
),
run AS (
  SELECT location, min(cluster) AS cluster FROM saved_assignments
  WHERE run_id = (SELECT min(run_id) FROM saved_assignments) GROUP BY location
), assigned AS (SELECT f.*, r.cluster FROM feat f JOIN run r USING (location)),
long AS (
  SELECT cluster, location, unnest(['total_cases_per_million', 'total_deaths_per_million', 'gdp_per_capita', 'human_development_index', 'aged_65_older', 'population_density']) AS feature, unnest(range(0, 6)) AS position,
         unnest([total_cases_per_million, total_deaths_per_million, gdp_per_capita, human_development_index, aged_65_older, population_density]) AS raw, unnest([z_total_cases_per_million, z_total_deaths_per_million, z_gdp_per_capita, z_human_development_index, z_aged_65_older, z_population_density]) AS z
  FROM assigned
)
SELECT CAST(cluster AS INTEGER) AS cluster, feature, avg(z) AS mean_z FROM long GROUP BY cluster, feature
