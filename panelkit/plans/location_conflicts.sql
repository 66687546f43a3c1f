-- Pairs of a code and a name of which one also occurs with another.
WITH named AS (
  SELECT * FROM typed_panel WHERE iso_code IS NOT NULL AND location IS NOT NULL
), pairs AS (
  SELECT iso_code, location, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
  FROM named GROUP BY iso_code, location
)
SELECT p.*, (SELECT count(DISTINCT location) FROM named n WHERE n.iso_code = p.iso_code) AS code_locations,
       (SELECT count(DISTINCT iso_code) FROM named n WHERE n.location = p.location) AS location_codes
FROM pairs p
WHERE code_locations > 1 OR location_codes > 1
