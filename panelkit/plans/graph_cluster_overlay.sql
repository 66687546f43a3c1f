WITH nodes AS (
  SELECT location, min({'d': date, 'v': human_development_index}).v AS h
  FROM typed_panel
  WHERE continent IS NOT NULL AND human_development_index IS NOT NULL AND date IS NOT NULL
  GROUP BY location
), run AS (
  SELECT location, min(cluster) AS cluster FROM saved_assignments
  WHERE run_id = (SELECT min(run_id) FROM saved_assignments) GROUP BY location
)
SELECT n.location, n.h AS human_development_index, CAST(coalesce(r.cluster, -1) AS INTEGER) AS cluster,
       r.cluster IS NOT NULL AS is_assigned
FROM nodes n LEFT JOIN run r ON r.location = n.location
