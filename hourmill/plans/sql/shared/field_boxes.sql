SELECT field_name, n_present, p25, p50, p75, p75 - p25 AS iqr,
       min(x) FILTER (x BETWEEN low AND high) AS whisker_low,
       max(x) FILTER (x BETWEEN low AND high) AS whisker_high,
       count(*) FILTER (x < low) AS n_below,
       count(*) FILTER (x > high) AS n_above
FROM ($field_fences) LEFT JOIN ($applicant_values) USING (field_name)
GROUP BY field_name, n_present, p25, p50, p75
