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
runs AS (
  SELECT run_id, location, min(cluster) AS cluster FROM saved_assignments GROUP BY run_id, location
), assigned AS (SELECT r.run_id, f.*, r.cluster FROM feat f JOIN runs r USING (location)),
pairs AS (
  SELECT a.run_id, a.location, a.cluster AS own, b.cluster AS other, sqrt((a.z_total_cases_per_million - b.z_total_cases_per_million) * (a.z_total_cases_per_million - b.z_total_cases_per_million) + (a.z_total_deaths_per_million - b.z_total_deaths_per_million) * (a.z_total_deaths_per_million - b.z_total_deaths_per_million) + (a.z_gdp_per_capita - b.z_gdp_per_capita) * (a.z_gdp_per_capita - b.z_gdp_per_capita) + (a.z_human_development_index - b.z_human_development_index) * (a.z_human_development_index - b.z_human_development_index) + (a.z_aged_65_older - b.z_aged_65_older) * (a.z_aged_65_older - b.z_aged_65_older) + (a.z_population_density - b.z_population_density) * (a.z_population_density - b.z_population_density)) AS d,
         a.location = b.location AS self
  FROM assigned a JOIN assigned b ON a.run_id = b.run_id
), per_cluster AS (
  SELECT run_id, location, own, other, sum(d) AS s, count(*) FILTER (WHERE NOT self) AS m, count(*) AS c
  FROM pairs GROUP BY run_id, location, own, other
), per_point AS (
  SELECT run_id, location, own,
         max(CASE WHEN own = other THEN m END) AS n_others,
         max(CASE WHEN own = other THEN s END) AS own_sum,
         min(CASE WHEN own <> other THEN s / c END) AS b
  FROM per_cluster GROUP BY run_id, location, own
), scored AS (
  SELECT run_id, location, own AS cluster,
         CASE WHEN n_others = 0 OR b IS NULL THEN 0.0
              WHEN own_sum / n_others = 0 AND b = 0 THEN 0.0
              ELSE (b - own_sum / n_others) / greatest(own_sum / n_others, b) END AS s
  FROM per_point
), summary AS (
  SELECT run_id, count(*) AS points, count(DISTINCT cluster) AS clusters,
         CASE WHEN count(DISTINCT cluster) >= 2 THEN avg(s) END AS silhouette
  FROM scored GROUP BY run_id
), unmatched AS (
  SELECT run_id, count(DISTINCT location) AS unmatched FROM saved_assignments
  WHERE location NOT IN (SELECT location FROM feat) GROUP BY run_id
), methods AS (SELECT run_id, min(method) AS method FROM saved_assignments GROUP BY run_id)
SELECT m.run_id, m.method, coalesce(s.points, 0) AS points, coalesce(s.clusters, 0) AS clusters,
       s.silhouette, coalesce(u.unmatched, 0) AS unmatched
FROM methods m LEFT JOIN summary s USING (run_id) LEFT JOIN unmatched u USING (run_id)
