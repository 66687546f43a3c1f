WITH dated AS (SELECT * FROM typed_panel WHERE date IS NOT NULL),
snap AS (
  SELECT location,
    max({'d': date, 'v': continent}) FILTER (WHERE continent IS NOT NULL).v AS continent,
    max({'d': date, 'v': total_cases_per_million}) FILTER (WHERE total_cases_per_million IS NOT NULL).v AS f1,
    max({'d': date, 'v': total_deaths_per_million}) FILTER (WHERE total_deaths_per_million IS NOT NULL).v AS f2,
    max({'d': date, 'v': gdp_per_capita}) FILTER (WHERE gdp_per_capita IS NOT NULL).v AS f3,
    max({'d': date, 'v': human_development_index}) FILTER (WHERE human_development_index IS NOT NULL).v AS f4,
    max({'d': date, 'v': aged_65_older}) FILTER (WHERE aged_65_older IS NOT NULL).v AS f5,
    max({'d': date, 'v': population_density}) FILTER (WHERE population_density IS NOT NULL).v AS f6
  FROM dated GROUP BY location
), long AS (
  SELECT location, unnest([1, 2, 3, 4, 5, 6]) AS i, unnest([f1, f2, f3, f4, f5, f6]) AS v
  FROM snap WHERE continent IS NOT NULL
), names AS (
  SELECT unnest([1, 2, 3, 4, 5, 6]) AS i,
         unnest(['total_cases_per_million', 'total_deaths_per_million', 'gdp_per_capita',
                 'human_development_index', 'aged_65_older', 'population_density']) AS feature
), pairs AS (
  SELECT a.i AS ia, b.i AS ib, a.v AS x, b.v AS y
  FROM long a JOIN long b ON a.location = b.location AND a.i < b.i
  WHERE a.v IS NOT NULL AND b.v IS NOT NULL
), grid AS (
  SELECT a.i AS ia, b.i AS ib FROM names a JOIN names b ON a.i < b.i
)
SELECT na.feature AS feature_a, nb.feature AS feature_b, count(p.x) AS n,
       CASE WHEN count(p.x) >= 2 AND stddev_pop(p.x) > 0 AND stddev_pop(p.y) > 0
            THEN covar_pop(p.x, p.y) / (stddev_pop(p.x) * stddev_pop(p.y)) END AS r
FROM grid g JOIN names na ON na.i = g.ia JOIN names nb ON nb.i = g.ib
LEFT JOIN pairs p ON p.ia = g.ia AND p.ib = g.ib
GROUP BY na.feature, nb.feature
