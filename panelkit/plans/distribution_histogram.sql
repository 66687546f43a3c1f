WITH v AS (
  SELECT total_cases / coalesce(nullif(population, 0), 1) * 1000000 AS x
  FROM typed_panel WHERE date = DATE '2021-03-07' AND total_cases > 0
), b AS (
  SELECT min(x) AS lo0, max(x) AS hi0, (max(x) - min(x)) / 50 AS w, count(*) AS n FROM v
), bins AS (
  SELECT CAST(i AS INTEGER) AS bin FROM b, range(1, 51) t(i) WHERE b.lo0 < b.hi0
  UNION ALL
  SELECT 1 FROM b WHERE b.lo0 = b.hi0
), counted AS (
  SELECT CASE WHEN b.lo0 = b.hi0 THEN 1
              ELSE least(50, CAST(floor((x - b.lo0) / b.w) AS BIGINT) + 1) END AS bin,
         count(*) AS c
  FROM v, b GROUP BY 1
)
SELECT bins.bin,
       CASE WHEN b.lo0 = b.hi0 THEN b.lo0 ELSE b.lo0 + (bins.bin - 1) * b.w END AS lo,
       CASE WHEN b.lo0 = b.hi0 THEN b.hi0 ELSE b.lo0 + bins.bin * b.w END AS hi,
       CAST(coalesce(counted.c, 0) AS BIGINT) AS count
FROM bins CROSS JOIN b LEFT JOIN counted ON counted.bin = bins.bin
ORDER BY bins.bin
