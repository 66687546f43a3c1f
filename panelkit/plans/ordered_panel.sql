SELECT *, CAST(rank() OVER (ORDER BY iso_code, date NULLS LAST) AS BIGINT) AS row_rank
FROM typed_panel
ORDER BY iso_code, date NULLS LAST
