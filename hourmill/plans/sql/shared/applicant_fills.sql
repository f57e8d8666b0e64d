WITH learned_from AS (FROM loan_applicants)
$fill_values
