WITH versions AS (
  SELECT *, count(*) AS copies FROM typed_panel WHERE date IS NOT NULL GROUP BY ALL
)
SELECT iso_code, date, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions,
       count(*) > 1 AS conflicting
FROM versions GROUP BY iso_code, date HAVING sum(copies) > 1
