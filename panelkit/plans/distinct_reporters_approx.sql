-- Exact distinct counts; the job's estimate must equal them for small dates.
SELECT date, count(DISTINCT iso_code) AS reporters
FROM typed_panel
WHERE date IS NOT NULL AND continent IS NOT NULL AND new_cases > 0
GROUP BY date ORDER BY date
