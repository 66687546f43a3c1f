WITH reqs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM view_requests
  ) WHERE rn = 1
), norm AS (
  SELECT request_id,
         lower(regexp_replace(view, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS v,
         lower(regexp_replace(metric, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS m,
         iso_code, anchor_date, delta, quantile, method, k,
         regexp_full_match(anchor_date, '\d{4}-\d{2}-\d{2}')
           AND try_strptime(anchor_date, '%Y-%m-%d') IS NOT NULL AS good_date,
         anchor_date <> '' AS date_present,
         quantile <> '' AS q_present,
         CASE WHEN regexp_full_match(quantile, '[ \t\n\x0B\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*')
              THEN try_cast(trim(quantile) AS DOUBLE) END AS qv
  FROM reqs
), codes AS (SELECT DISTINCT iso_code FROM typed_panel WHERE iso_code IS NOT NULL),
checked AS (
  SELECT n.request_id, n.v AS view,
    CASE
      WHEN n.v IS NULL OR n.v NOT IN ('series', 'geo', 'distribution', 'weekly_total', 'weekly_new',
                                      'weekly_metric', 'bands', 'clustering', 'elbow', 'compare')
        THEN 'unknown_view'
      WHEN n.v IN ('distribution', 'weekly_metric') AND (n.m IS NULL OR n.m NOT IN (
             'total_cases', 'new_cases', 'total_deaths', 'new_deaths', 'icu_patients', 'hosp_patients',
             'total_tests', 'new_tests', 'total_vaccinations', 'people_vaccinated',
             'people_fully_vaccinated', 'new_vaccinations', 'vaccinations_per_hundred',
             'reproduction_rate', 'positive_rate', 'tests_per_case'))
        THEN 'unknown_metric'
      WHEN n.v = 'series' AND (n.iso_code IS NULL OR n.iso_code NOT IN (SELECT iso_code FROM codes))
        THEN 'unknown_code'
      WHEN n.v IN ('geo', 'distribution', 'weekly_total', 'weekly_new', 'weekly_metric')
           AND NOT coalesce(n.good_date, false) THEN 'bad_date'
      WHEN n.v = 'clustering' AND n.date_present AND NOT coalesce(n.good_date, false) THEN 'bad_date'
      WHEN n.v IN ('weekly_total', 'weekly_new', 'weekly_metric') AND (n.delta IS NULL OR n.delta < 1)
        THEN 'bad_delta'
      WHEN n.v = 'bands' AND n.q_present AND NOT coalesce(n.qv BETWEEN 0 AND 1, false) THEN 'bad_quantile'
      WHEN n.v = 'clustering' AND (n.method IS NULL OR lower(n.method) NOT IN
             ('kmeans_auto', 'kmeans_fixed', 'gmm', 'dbscan')) THEN 'unknown_method'
      WHEN n.v IN ('clustering', 'elbow') AND n.k IS NOT NULL AND (n.k < 2 OR n.k > 10) THEN 'bad_k'
    END AS reason
  FROM norm n
)
SELECT request_id, view, CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, reason
FROM checked
