WITH days AS (
  SELECT DISTINCT iso_code, date FROM typed_panel WHERE date IS NOT NULL
), gaps AS (
  SELECT *, date_diff('day', lag(date) OVER (PARTITION BY iso_code ORDER BY date), date) AS gap FROM days
), per_code AS (
  SELECT iso_code, min(date) AS first_date, max(date) AS last_date, count(*) AS report_dates,
         median(gap) AS median_gap_days
  FROM gaps GROUP BY iso_code
)
SELECT iso_code, first_date, last_date, report_dates, CAST(median_gap_days AS DOUBLE) AS median_gap_days,
       CASE WHEN report_dates = 1 THEN 'single' WHEN median_gap_days = 1 THEN 'daily'
            WHEN median_gap_days = 7 THEN 'weekly' ELSE 'irregular' END AS cadence,
       CAST(date_diff('day', last_date, (SELECT max(date) FROM typed_panel)) AS INTEGER) AS days_since_last
FROM per_code
