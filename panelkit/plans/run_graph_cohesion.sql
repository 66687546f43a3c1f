-- Modularity of every run from the edges among its own nodes.
WITH nodes AS (
  SELECT location, first(human_development_index ORDER BY date, human_development_index) AS h
  FROM typed_panel
  WHERE continent IS NOT NULL AND human_development_index IS NOT NULL AND date IS NOT NULL
  GROUP BY location
), members AS (
  SELECT a.run_id, a.location, min(a.cluster) AS cluster, any_value(n.h) AS h
  FROM saved_assignments a JOIN nodes n USING (location)
  GROUP BY a.run_id, a.location
), edges AS (
  SELECT a.run_id, a.cluster AS one, b.cluster AS other, 5 - round_even(abs(a.h - b.h) * 100, 0) AS weight
  FROM members a JOIN members b ON a.run_id = b.run_id AND a.location < b.location
  WHERE round_even(abs(a.h - b.h) * 100, 0) <= 4
), totals AS (
  SELECT run_id, sum(weight) AS w, coalesce(sum(weight) FILTER (one = other), 0) AS inside FROM edges GROUP BY run_id
), ends AS (
  SELECT run_id, cluster, sum(weight) AS d
  FROM (SELECT run_id, one AS cluster, weight FROM edges UNION ALL SELECT run_id, other, weight FROM edges)
  GROUP BY run_id, cluster
), expected AS (
  SELECT run_id, sum(power(d / (2 * w), 2)) AS share FROM ends JOIN totals USING (run_id) GROUP BY run_id
)
SELECT r.run_id, (SELECT count(*) FROM members m WHERE m.run_id = r.run_id) AS nodes,
       CAST(coalesce(w, 0) AS BIGINT) AS total_weight, CAST(coalesce(inside, 0) AS BIGINT) AS inside_weight,
       inside / w - share AS modularity
FROM (SELECT DISTINCT run_id FROM saved_assignments) r LEFT JOIN totals USING (run_id) LEFT JOIN expected USING (run_id)
