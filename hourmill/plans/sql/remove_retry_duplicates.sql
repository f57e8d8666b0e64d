SELECT *, count(*) AS n_copies FROM loan_applicants GROUP BY ALL
