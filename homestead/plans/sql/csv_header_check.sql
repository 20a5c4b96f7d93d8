WITH cleaned AS (
  SELECT file, line_no, line,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS clean
  FROM listing_csv_lines
),
split AS (
  SELECT file, line_no, line,
         list_transform(regexp_extract_all(clean || ',', '((?:"[^"]*"|[^,"])*),', 1),
                        lambda x: CASE WHEN regexp_matches(x, '^".*"$') THEN substr(x, 2, length(x) - 2) ELSE x END) AS fields
  FROM cleaned
),
headers AS (
  SELECT file, list_transform(fields, lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS names
  FROM split WHERE line_no = 1
),
data AS (
  SELECT s.file, s.line_no, s.line, s.fields, h.names
  FROM split s LEFT JOIN headers h ON s.file = h.file
  WHERE s.line_no > 1
),
per_file AS (SELECT file, CAST(count(*) FILTER (WHERE line_no > 1) AS BIGINT) AS data_lines FROM listing_csv_lines GROUP BY file)
SELECT p.file,
       coalesce(list_sort(h.names) = ['bathrooms', 'id', 'index', 'loc', 'price', 'rooms', 'size', 'year'], false) AS same_names,
       coalesce(h.names = ['index', 'id', 'size', 'loc', 'rooms', 'bathrooms', 'year', 'price'], false) AS same_order,
       p.data_lines
FROM per_file p LEFT JOIN headers h ON p.file = h.file
