-- Adjusted Rand index of every two runs, from all pairs of shared units.
WITH members AS (
  SELECT run_id, iso_code, min(cluster) AS cluster FROM saved_assignments GROUP BY run_id, iso_code
), shared AS (
  SELECT a.run_id AS run_a, b.run_id AS run_b, a.iso_code, a.cluster AS a, b.cluster AS b
  FROM members a JOIN members b ON a.iso_code = b.iso_code AND a.run_id < b.run_id
), pairs AS (
  SELECT x.run_a, x.run_b, count(*) AS n, count(*) FILTER (x.a = y.a) AS together_a, count(*) FILTER (x.b = y.b) AS together_b,
         count(*) FILTER (x.a = y.a AND x.b = y.b) AS together_both
  FROM shared x JOIN shared y ON x.run_a = y.run_a AND x.run_b = y.run_b AND x.iso_code < y.iso_code
  GROUP BY x.run_a, x.run_b
), expected AS (
  SELECT *, together_a::DOUBLE * together_b / n AS e, (together_a + together_b) / 2.0 - together_a::DOUBLE * together_b / n AS spread FROM pairs
)
SELECT run_a, run_b, (SELECT count(*) FROM shared s WHERE s.run_a = p.run_a AND s.run_b = p.run_b) AS units,
       together_a, together_b, together_both, CASE WHEN spread = 0 THEN 1 ELSE (together_both - e) / spread END AS agreement
FROM expected p
