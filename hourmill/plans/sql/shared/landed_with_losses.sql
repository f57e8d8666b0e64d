-- Typed landing rows that still have their texts, and the number of values lost in typing.
SELECT *, len([t FOR t IN texts IF NOT contains(t, 'NA')]) - list_count(numbers) AS n_uncastable
FROM (
  SELECT *, $numbers AS numbers
  FROM (
    SELECT file_id, row_no, yyyy || mm || dd AS day_key, yyyy || mm || dd || hh AS hour_key,
           [$fields] AS texts, $typed_fields
    FROM loan_landing
  )
)
