WITH nodes AS (
  SELECT location, min({'d': date, 'v': human_development_index}).v AS h
  FROM typed_panel
  WHERE continent IS NOT NULL AND human_development_index IS NOT NULL AND date IS NOT NULL
  GROUP BY location
), cells AS (
  SELECT CASE WHEN round_even(abs(a.h - b.h) * 100, 0) <= 4
              THEN CAST(5 - round_even(abs(a.h - b.h) * 100, 0) AS INTEGER) ELSE 0 END AS score
  FROM nodes a, nodes b
)
SELECT score, count(*) AS cells FROM cells GROUP BY score ORDER BY score
