-- Sums over seven calendar days per code, by a join of each row with the rows of its window.
SELECT a.iso_code, a.date, sum(b.new_cases) AS new_cases_7d, sum(b.new_deaths) AS new_deaths_7d,
       sum(b.new_cases) / nullif(any_value(a.population), 0) * 1000000 AS cases_per_million,
       sum(b.new_deaths) / nullif(any_value(a.population), 0) * 1000000 AS deaths_per_million
FROM merged_panel a
JOIN merged_panel b ON a.iso_code IS NOT DISTINCT FROM b.iso_code AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.iso_code, a.date
