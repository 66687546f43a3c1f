WITH latest AS (
  SELECT iso_code, max(date) AS d FROM typed_panel WHERE date IS NOT NULL GROUP BY iso_code
)
SELECT p.iso_code, max(p.location) AS location
FROM typed_panel p JOIN latest l ON p.iso_code = l.iso_code AND p.date = l.d
GROUP BY p.iso_code
