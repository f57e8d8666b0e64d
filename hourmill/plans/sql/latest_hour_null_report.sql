WITH latest AS (
  SELECT * FROM ($typed_lines) QUALIFY hour_key = max(hour_key) OVER ()
)
SELECT field_name, hour_key, count(*) AS n_rows, count(*) - count(x) AS n_missing,
       n_missing / n_rows AS missing_share
FROM (SELECT hour_key, unnest($field_names) AS field_name, unnest($numbers) AS x FROM latest)
GROUP BY field_name, hour_key
