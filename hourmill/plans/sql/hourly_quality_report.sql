SELECT hour_key, count(*) AS n_rows, count(*) FILTER (serious_dlqin2yrs) / n_rows AS default_rate,
       1 - count(monthly_income) / n_rows AS income_missing_share,
       1 - count(dependents) / n_rows AS dependents_missing_share,
       count(*) FILTER (age = 0) AS n_age_zero,
       count(*) FILTER ($is_implausibly_late) AS n_implausible,
       median(monthly_income::DOUBLE) AS median_income
FROM ($landed_typed)
GROUP BY hour_key
