SELECT file_id, CASE WHEN sum(n_uncastable) = 0 THEN 'loaded' ELSE 'refused' END AS status,
       count(*) AS n_rows, sum(n_uncastable)::BIGINT AS n_uncastable,
       CASE WHEN sum(n_uncastable) = 0 THEN count(*) ELSE 0 END AS rows_loaded
FROM ($landed_with_losses)
GROUP BY file_id
