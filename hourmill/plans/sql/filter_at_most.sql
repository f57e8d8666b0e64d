SELECT * FROM loan_applicants WHERE real_estate_loans <= 10
