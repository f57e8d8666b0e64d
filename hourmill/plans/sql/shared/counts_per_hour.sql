SELECT hour_key, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows
FROM (SELECT hour_key, count(*) AS n FROM ($landed_text) GROUP BY hour_key) s
FULL JOIN (SELECT hour_key, count(*) AS n FROM loan_applicants GROUP BY hour_key) t USING (hour_key)
