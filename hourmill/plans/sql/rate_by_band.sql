SELECT floor(age / 10)::BIGINT * 10 AS band_start, count(*) AS n_rows,
       count(*) FILTER (serious_dlqin2yrs) AS n_defaults, n_defaults / n_rows AS default_rate
FROM loan_applicants
WHERE age IS NOT NULL
GROUP BY band_start
