WITH stacked AS (
  SELECT iso_code, 'total_cases' AS metric, date, total_cases AS value FROM typed_panel
  UNION ALL
  SELECT iso_code, 'total_deaths' AS metric, date, total_deaths AS value FROM typed_panel
), reduced AS (
  SELECT iso_code, metric, date, max(value) AS value FROM stacked
  WHERE date IS NOT NULL AND value IS NOT NULL GROUP BY ALL
), prev AS (
  SELECT *, lag(date) OVER w AS previous_date, lag(value) OVER w AS previous_value
  FROM reduced WINDOW w AS (PARTITION BY iso_code, metric ORDER BY date)
)
SELECT iso_code, metric, date, value, previous_date, previous_value, previous_value - value AS "drop"
FROM prev WHERE value < previous_value
