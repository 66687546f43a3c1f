SELECT date, sum(new_cases) AS new_cases_sum
FROM typed_panel
WHERE date IS NOT NULL
GROUP BY date
HAVING count(new_cases) > 0 AND sum(new_cases) <> 0
ORDER BY date
