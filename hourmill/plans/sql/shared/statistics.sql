count(x) AS n_present, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
max(x) AS max_value
