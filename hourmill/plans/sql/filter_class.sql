SELECT * FROM loan_applicants WHERE serious_dlqin2yrs
