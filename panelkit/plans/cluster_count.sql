SELECT run_id, min(method) AS method,
       count(DISTINCT cluster) FILTER (WHERE cluster <> -1) AS n_clusters,
       count(DISTINCT iso_code) AS members,
       count(DISTINCT iso_code) FILTER (WHERE cluster = -1) AS noise_members
FROM saved_assignments GROUP BY run_id
