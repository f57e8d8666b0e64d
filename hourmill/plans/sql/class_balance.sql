SELECT serious_dlqin2yrs::INTEGER AS label_value, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER () AS class_share
FROM loan_applicants
WHERE serious_dlqin2yrs IS NOT NULL
GROUP BY serious_dlqin2yrs
