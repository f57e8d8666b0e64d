SELECT field_name, days_each, count(x) AS n_present,
       count(*) FILTER (x * days_each > 730) AS n_implausible, max(x)::INTEGER AS max_count,
       max(x)::BIGINT * days_each AS max_days
FROM (VALUES ('late_30_59', 30), ('late_60_89', 60), ('late_90', 90)) late(field_name, days_each)
LEFT JOIN ($applicant_values) USING (field_name)
GROUP BY field_name, days_each
