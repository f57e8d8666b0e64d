SELECT field_name, count(x) AS n_present, count(*) - count(x) AS n_missing, avg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM ($landed_values)
GROUP BY field_name
