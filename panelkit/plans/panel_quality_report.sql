-- Cell quality of the raw export, one row per column.
WITH counts AS (
SELECT 'iso_code' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE iso_code IS NULL) AS null_cells,
       count(*) FILTER (WHERE iso_code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       0 AS invalid_cells
FROM country_days
UNION ALL
SELECT 'continent' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE continent IS NULL) AS null_cells,
       count(*) FILTER (WHERE continent IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       0 AS invalid_cells
FROM country_days
UNION ALL
SELECT 'location' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE location IS NULL) AS null_cells,
       count(*) FILTER (WHERE location IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       0 AS invalid_cells
FROM country_days
UNION ALL
SELECT 'date' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE date IS NULL) AS null_cells,
       count(*) FILTER (WHERE date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE date IS NOT NULL AND date NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT (regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'total_cases' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE total_cases IS NULL) AS null_cells,
       count(*) FILTER (WHERE total_cases IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE total_cases IS NOT NULL AND total_cases NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(total_cases, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(total_cases, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'new_cases' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE new_cases IS NULL) AS null_cells,
       count(*) FILTER (WHERE new_cases IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE new_cases IS NOT NULL AND new_cases NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(new_cases, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(new_cases, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'total_deaths' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE total_deaths IS NULL) AS null_cells,
       count(*) FILTER (WHERE total_deaths IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE total_deaths IS NOT NULL AND total_deaths NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(total_deaths, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(total_deaths, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'new_deaths' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE new_deaths IS NULL) AS null_cells,
       count(*) FILTER (WHERE new_deaths IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE new_deaths IS NOT NULL AND new_deaths NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(new_deaths, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(new_deaths, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'total_cases_per_million' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE total_cases_per_million IS NULL) AS null_cells,
       count(*) FILTER (WHERE total_cases_per_million IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE total_cases_per_million IS NOT NULL AND total_cases_per_million NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(total_cases_per_million, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(total_cases_per_million, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'new_cases_per_million' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE new_cases_per_million IS NULL) AS null_cells,
       count(*) FILTER (WHERE new_cases_per_million IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE new_cases_per_million IS NOT NULL AND new_cases_per_million NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(new_cases_per_million, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(new_cases_per_million, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'total_deaths_per_million' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE total_deaths_per_million IS NULL) AS null_cells,
       count(*) FILTER (WHERE total_deaths_per_million IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE total_deaths_per_million IS NOT NULL AND total_deaths_per_million NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(total_deaths_per_million, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(total_deaths_per_million, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'new_deaths_per_million' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE new_deaths_per_million IS NULL) AS null_cells,
       count(*) FILTER (WHERE new_deaths_per_million IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE new_deaths_per_million IS NOT NULL AND new_deaths_per_million NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(new_deaths_per_million, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(new_deaths_per_million, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'reproduction_rate' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE reproduction_rate IS NULL) AS null_cells,
       count(*) FILTER (WHERE reproduction_rate IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE reproduction_rate IS NOT NULL AND reproduction_rate NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(reproduction_rate, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(reproduction_rate, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'icu_patients' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE icu_patients IS NULL) AS null_cells,
       count(*) FILTER (WHERE icu_patients IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE icu_patients IS NOT NULL AND icu_patients NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(icu_patients, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(icu_patients, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'hosp_patients' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE hosp_patients IS NULL) AS null_cells,
       count(*) FILTER (WHERE hosp_patients IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE hosp_patients IS NOT NULL AND hosp_patients NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(hosp_patients, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(hosp_patients, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'total_tests' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE total_tests IS NULL) AS null_cells,
       count(*) FILTER (WHERE total_tests IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE total_tests IS NOT NULL AND total_tests NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(total_tests, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(total_tests, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'new_tests' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE new_tests IS NULL) AS null_cells,
       count(*) FILTER (WHERE new_tests IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE new_tests IS NOT NULL AND new_tests NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(new_tests, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(new_tests, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'positive_rate' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE positive_rate IS NULL) AS null_cells,
       count(*) FILTER (WHERE positive_rate IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE positive_rate IS NOT NULL AND positive_rate NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(positive_rate, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(positive_rate, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'tests_per_case' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE tests_per_case IS NULL) AS null_cells,
       count(*) FILTER (WHERE tests_per_case IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE tests_per_case IS NOT NULL AND tests_per_case NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(tests_per_case, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(tests_per_case, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'tests_units' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE tests_units IS NULL) AS null_cells,
       count(*) FILTER (WHERE tests_units IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       0 AS invalid_cells
FROM country_days
UNION ALL
SELECT 'total_vaccinations' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE total_vaccinations IS NULL) AS null_cells,
       count(*) FILTER (WHERE total_vaccinations IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE total_vaccinations IS NOT NULL AND total_vaccinations NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(total_vaccinations, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(total_vaccinations, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'people_vaccinated' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE people_vaccinated IS NULL) AS null_cells,
       count(*) FILTER (WHERE people_vaccinated IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE people_vaccinated IS NOT NULL AND people_vaccinated NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(people_vaccinated, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(people_vaccinated, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'people_fully_vaccinated' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE people_fully_vaccinated IS NULL) AS null_cells,
       count(*) FILTER (WHERE people_fully_vaccinated IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE people_fully_vaccinated IS NOT NULL AND people_fully_vaccinated NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(people_fully_vaccinated, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(people_fully_vaccinated, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'new_vaccinations' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE new_vaccinations IS NULL) AS null_cells,
       count(*) FILTER (WHERE new_vaccinations IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE new_vaccinations IS NOT NULL AND new_vaccinations NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(new_vaccinations, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(new_vaccinations, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'vaccinations_per_hundred' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE vaccinations_per_hundred IS NULL) AS null_cells,
       count(*) FILTER (WHERE vaccinations_per_hundred IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE vaccinations_per_hundred IS NOT NULL AND vaccinations_per_hundred NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(vaccinations_per_hundred, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(vaccinations_per_hundred, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'people_fully_vaccinated_per_hundred' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE people_fully_vaccinated_per_hundred IS NULL) AS null_cells,
       count(*) FILTER (WHERE people_fully_vaccinated_per_hundred IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE people_fully_vaccinated_per_hundred IS NOT NULL AND people_fully_vaccinated_per_hundred NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(people_fully_vaccinated_per_hundred, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(people_fully_vaccinated_per_hundred, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'population' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE population IS NULL) AS null_cells,
       count(*) FILTER (WHERE population IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE population IS NOT NULL AND population NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(population, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(population, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'population_density' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE population_density IS NULL) AS null_cells,
       count(*) FILTER (WHERE population_density IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE population_density IS NOT NULL AND population_density NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(population_density, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(population_density, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'gdp_per_capita' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE gdp_per_capita IS NULL) AS null_cells,
       count(*) FILTER (WHERE gdp_per_capita IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE gdp_per_capita IS NOT NULL AND gdp_per_capita NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(gdp_per_capita, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(gdp_per_capita, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'aged_65_older' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE aged_65_older IS NULL) AS null_cells,
       count(*) FILTER (WHERE aged_65_older IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE aged_65_older IS NOT NULL AND aged_65_older NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(aged_65_older, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(aged_65_older, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
UNION ALL
SELECT 'human_development_index' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE human_development_index IS NULL) AS null_cells,
       count(*) FILTER (WHERE human_development_index IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS token_cells,
       count(*) FILTER (WHERE human_development_index IS NOT NULL AND human_development_index NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND NOT coalesce(regexp_full_match(human_development_index, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*') AND isfinite(try_cast(trim(human_development_index, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)), false)) AS invalid_cells
FROM country_days
)
SELECT column_name, total_rows, null_cells, token_cells, invalid_cells,
       total_rows - null_cells - token_cells - invalid_cells AS valid_cells
FROM counts
