WITH hours AS ($counts_per_hour)
SELECT *, source_rows - target_rows AS diff, source_rows = target_rows AS matches
FROM (
  SELECT 'hour' AS grain, * FROM hours
  UNION ALL
  SELECT 'total', 'ALL', coalesce(sum(source_rows), 0)::BIGINT,
         coalesce(sum(target_rows), 0)::BIGINT
  FROM hours
)
