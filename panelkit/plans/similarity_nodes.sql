WITH nodes AS (
  SELECT location, min({'d': date, 'v': human_development_index}).v AS h
  FROM typed_panel
  WHERE continent IS NOT NULL AND human_development_index IS NOT NULL AND date IS NOT NULL
  GROUP BY location
), edges AS (
  SELECT a.location AS src, b.location AS dst, CAST(5 - round_even(abs(a.h - b.h) * 100, 0) AS BIGINT) AS w
  FROM nodes a, nodes b
  WHERE a.location < b.location AND round_even(abs(a.h - b.h) * 100, 0) <= 4
), ends AS (
  SELECT src AS location, w FROM edges UNION ALL SELECT dst AS location, w FROM edges
)
SELECT n.location, n.h AS human_development_index, count(e.w) AS degree,
       CAST(coalesce(sum(e.w), 0) AS BIGINT) AS weighted_degree
FROM nodes n LEFT JOIN ends e ON e.location = n.location
GROUP BY n.location, n.h
