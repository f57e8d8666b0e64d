WITH numbered AS (
  SELECT unnest($field_names) AS field_name, unnest(range(1, 12)) AS i
), pairs AS (
  SELECT a.field_name AS field_a, b.field_name AS field_b, a.i, b.i AS j
  FROM numbered a JOIN numbered b ON a.i < b.i
), points AS (
  SELECT field_a, field_b, numbers[i] AS x, numbers[j] AS y
  FROM pairs LEFT JOIN (SELECT $numbers AS numbers FROM loan_applicants)
    ON isfinite(numbers[i]) AND isfinite(numbers[j])
)
SELECT field_a, field_b, count(x) AS n_pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM points
GROUP BY ALL
