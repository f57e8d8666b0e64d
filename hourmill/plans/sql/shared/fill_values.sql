-- The recommended fills, learned from the table `learned_from`.
SELECT round(median(monthly_income::DOUBLE))::INTEGER AS income_fill,
       round(median(age::DOUBLE))::INTEGER AS age_fill,
       (SELECT dependents FROM learned_from WHERE dependents IS NOT NULL
        GROUP BY dependents ORDER BY count(*) DESC, dependents LIMIT 1) AS dependents_fill
FROM learned_from
