-- Each unit's last known values on every date, summed per continent.
WITH units AS (
  SELECT iso_code, arg_max(continent, date) FILTER (continent IS NOT NULL) AS continent
  FROM merged_panel GROUP BY iso_code
), days AS (
  SELECT DISTINCT date FROM merged_panel
), carried AS (
  SELECT u.continent, d.date, u.iso_code,
         arg_max(p.total_cases, p.date) FILTER (p.total_cases IS NOT NULL) AS total_cases,
         arg_max(p.total_deaths, p.date) FILTER (p.total_deaths IS NOT NULL) AS total_deaths
  FROM units u CROSS JOIN days d
  JOIN merged_panel p ON p.iso_code IS NOT DISTINCT FROM u.iso_code AND p.date <= d.date
  WHERE u.continent IS NOT NULL
  GROUP BY u.continent, d.date, u.iso_code
)
SELECT continent, date, sum(total_cases) AS total_cases, sum(total_deaths) AS total_deaths, count(total_cases) AS units
FROM carried
GROUP BY continent, date
HAVING count(total_cases) > 0 OR count(total_deaths) > 0
