SELECT count(*) AS n_rows, count(*) FILTER (serious_dlqin2yrs) AS n_defaults,
       count(*) - count(serious_dlqin2yrs) AS n_unlabelled,
       n_defaults / nullif(n_rows, 0) AS default_rate
FROM loan_applicants
