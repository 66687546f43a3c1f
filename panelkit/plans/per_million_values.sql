SELECT iso_code, date, total_cases / coalesce(nullif(population, 0), 1) * 1000000 AS value
FROM typed_panel
