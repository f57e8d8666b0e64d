SELECT a.*
FROM loan_applicants a JOIN ($field_fences) ON field_name = 'revolving_utilization'
WHERE revolving_utilization IS NULL OR NOT isfinite(revolving_utilization)
   OR revolving_utilization::DOUBLE BETWEEN low AND high
