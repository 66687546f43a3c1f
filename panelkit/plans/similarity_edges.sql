WITH nodes AS (
  SELECT location, min({'d': date, 'v': human_development_index}).v AS h
  FROM typed_panel
  WHERE continent IS NOT NULL AND human_development_index IS NOT NULL AND date IS NOT NULL
  GROUP BY location
), scored AS (
  SELECT a.location AS src, b.location AS dst, round_even(abs(a.h - b.h) * 100, 0) AS g
  FROM nodes a, nodes b WHERE a.location < b.location
)
SELECT src, dst, CAST(5 - g AS INTEGER) AS weight FROM scored WHERE g <= 4
