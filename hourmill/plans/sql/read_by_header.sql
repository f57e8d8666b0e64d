WITH named AS (
  SELECT *, [least(list_position(given, $header_names[i]), list_position(given, $field_names[i]))
             FOR i IN range(1, 12)] AS places
  FROM (SELECT *, [lower(trim(ltrim(name, chr(65279)), ' "')) FOR name IN parts] AS given
        FROM ($split_lines))
), layouts AS (
  SELECT file_id, places AS positions,
         CASE WHEN list_count(places) = 11 AND places = range(2, 13) THEN 'agreed'
              WHEN list_count(places) = 11 THEN 'reordered'
              WHEN list_count(places) > 5 THEN 'partial'
              WHEN list_count(places) = 0 AND regexp_matches(line_text, '(^|,)[ "+.-]*[0-9]')
                THEN 'no_header'
              ELSE 'unmatched' END AS layout
  FROM named WHERE line_no = 1
), picked AS (
  SELECT file_id, line_no, hour_key, coalesce(layout, 'agreed') AS layout,
         CASE WHEN list_count(positions) > 5 THEN [parts[place] FOR place IN positions]
              ELSE parts[2:] END AS v
  FROM named LEFT JOIN layouts USING (file_id)
  WHERE hour_key IS NOT NULL AND trim(line_text, ' ') <> '' AND list_count(places) <= 5
    AND (line_no <> 1 OR layouts.layout = 'no_header')
), texts(file_id, line_no, hour_key, layout, $fields) AS (
  SELECT * EXCLUDE (v), v[1], v[2], v[3], v[4], v[5], v[6], v[7], v[8], v[9], v[10], v[11]
  FROM picked
)
SELECT file_id, line_no, hour_key, $fields, layout
FROM (SELECT file_id, line_no, hour_key, layout, $typed_fields FROM texts)
