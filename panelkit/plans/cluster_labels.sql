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
),
ratios AS (
  SELECT c.cluster, c.feature, c.position, c.cluster_mean, g.global_mean,
         CASE WHEN g.global_mean <> 0 THEN c.cluster_mean / g.global_mean END AS ratio
  FROM (SELECT cluster, feature, position, avg(raw) AS cluster_mean FROM long GROUP BY ALL) c
  JOIN (SELECT feature, avg(raw) AS global_mean FROM long GROUP BY feature) g USING (feature)
),
sided AS (
  SELECT *, CASE WHEN ratio > 1.3 THEN 'high' WHEN ratio < 0.7 THEN 'low' END AS side FROM ratios
), ranked AS (
  SELECT r.*, row_number() OVER (PARTITION BY cluster, side ORDER BY abs(ratio - 1) DESC, position) AS rank,
         coalesce(c.display_name, r.feature) AS shown
  FROM sided r LEFT JOIN indicator_catalog c ON c.indicator = r.feature
  WHERE side IS NOT NULL
), sizes AS (SELECT cluster, count(*) AS size FROM assigned GROUP BY cluster),
lists AS (
  SELECT s.cluster, s.size,
         coalesce(list(k.feature ORDER BY k.rank) FILTER (WHERE k.side = 'high'), []) AS high,
         coalesce(list(k.feature ORDER BY k.rank) FILTER (WHERE k.side = 'low'), []) AS low,
         coalesce(list('high ' || k.shown ORDER BY k.rank) FILTER (WHERE k.side = 'high' AND k.rank <= 2), []) AS hi2,
         coalesce(list('low ' || k.shown ORDER BY k.rank) FILTER (WHERE k.side = 'low' AND k.rank <= 2), []) AS lo2
  FROM sizes s LEFT JOIN ranked k USING (cluster)
  GROUP BY s.cluster, s.size
), phrases AS (
  SELECT cluster, size, hi2, lo2, list_filter([
    CASE WHEN list_has_any(high, ['gdp_per_capita', 'human_development_index'])
              AND NOT list_has_any(low, ['gdp_per_capita', 'human_development_index']) THEN 'developed'
         WHEN list_has_any(low, ['gdp_per_capita', 'human_development_index'])
              AND NOT list_has_any(high, ['gdp_per_capita', 'human_development_index']) THEN 'developing' END,
    CASE WHEN list_has_any(high, ['total_deaths_per_million', 'new_deaths_per_million']) THEN 'heavy health impact'
         WHEN list_has_any(low, ['total_deaths_per_million', 'new_deaths_per_million']) THEN 'light health impact' END,
    CASE WHEN list_has_any(high, ['total_cases_per_million', 'new_cases_per_million']) THEN 'high spread' END,
    CASE WHEN list_contains(high, 'aged_65_older') THEN 'ageing population' END,
    CASE WHEN list_contains(high, 'population_density') THEN 'dense' END,
    CASE WHEN list_contains(high, 'people_fully_vaccinated_per_hundred') THEN 'good coverage'
         WHEN list_contains(low, 'people_fully_vaccinated_per_hundred') THEN 'poor coverage' END
  ], lambda x: x IS NOT NULL) AS fired
  FROM lists
)
SELECT CAST(cluster AS INTEGER) AS cluster,
       CASE WHEN len(fired) > 0 THEN array_to_string(fired, ', ')
            WHEN len(hi2) + len(lo2) > 0 THEN array_to_string(list_concat(hi2, lo2), ', ')
            ELSE 'average cluster' END || ' (' || size || ' units)' AS label
FROM phrases
