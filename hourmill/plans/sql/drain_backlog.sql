SELECT hour_key, (row_number() OVER (ORDER BY hour_key))::INTEGER AS load_order, $ledger_totals,
       coalesce(sum(monthly_income), 0)::BIGINT AS income_sum
FROM ($unfinished_hours) LEFT JOIN ($landed_typed) USING (hour_key)
GROUP BY hour_key
