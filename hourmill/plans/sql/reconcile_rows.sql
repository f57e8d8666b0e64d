SELECT hour_key, file_id, row_no, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
       CASE WHEN t.n IS NULL THEN 'missing' WHEN s.n IS NULL THEN 'unexpected'
            WHEN t.n > s.n THEN 'duplicated' ELSE 'short' END AS verdict
FROM (SELECT hour_key, file_id, row_no, count(*) AS n FROM ($landed_text) GROUP BY ALL) s
FULL JOIN (SELECT hour_key, file_id, row_no, count(*) AS n FROM loan_applicants GROUP BY ALL) t
  USING (hour_key, file_id, row_no)
WHERE row_no IS NOT NULL AND s.n IS DISTINCT FROM t.n
  AND hour_key IN (SELECT hour_key FROM ($landed_text))
  AND hour_key IN (SELECT hour_key FROM loan_applicants)
