-- Bins the integers x of each series in the table `points`.
WITH spread AS (
  SELECT series, count(*) AS n, min(x) AS low, max(x) - min(x) AS r,
         quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS q
  FROM points GROUP BY series
), layout AS (
  SELECT *, greatest(1, ceil(r / greatest(1, least(
              greatest(2 * q / pow(n, 1 / 3), r / (2 * sqrt(n))), r / (log2(n) + 1)))))::BIGINT AS k
  FROM spread
), counts AS (
  SELECT series, least(k - 1, (x - low)::BIGINT * k // greatest(r, 1)::BIGINT) AS bin_no,
         count(*) AS n_rows
  FROM points JOIN layout USING (series) GROUP BY ALL
)
SELECT series, bin_no::INTEGER AS bin_no,
       CASE WHEN r = 0 THEN low - 0.5 ELSE low + bin_no * r / k END AS bin_low,
       CASE WHEN r = 0 THEN low + 0.5 ELSE low + (bin_no + 1) * r / k END AS bin_high,
       coalesce(n_rows, 0) AS n_rows
FROM (SELECT *, unnest(range(k)) AS bin_no FROM layout) LEFT JOIN counts USING (series, bin_no)
