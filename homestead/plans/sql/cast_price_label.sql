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
untyped AS (
  SELECT file, line_no, nullif(CASE WHEN coalesce(list_position(names, 'index'), 0) > 0 THEN fields[list_position(names, 'index')] END, '') AS "index", nullif(CASE WHEN coalesce(list_position(names, 'id'), 0) > 0 THEN fields[list_position(names, 'id')] END, '') AS id, nullif(CASE WHEN coalesce(list_position(names, 'size'), 0) > 0 THEN fields[list_position(names, 'size')] END, '') AS size, nullif(CASE WHEN coalesce(list_position(names, 'loc'), 0) > 0 THEN fields[list_position(names, 'loc')] END, '') AS loc, nullif(CASE WHEN coalesce(list_position(names, 'rooms'), 0) > 0 THEN fields[list_position(names, 'rooms')] END, '') AS rooms, nullif(CASE WHEN coalesce(list_position(names, 'bathrooms'), 0) > 0 THEN fields[list_position(names, 'bathrooms')] END, '') AS bathrooms, nullif(CASE WHEN coalesce(list_position(names, 'year'), 0) > 0 THEN fields[list_position(names, 'year')] END, '') AS year, nullif(CASE WHEN coalesce(list_position(names, 'price'), 0) > 0 THEN fields[list_position(names, 'price')] END, '') AS price
  FROM data WHERE len(fields) = len(names)
)
SELECT file, line_no, price,
       CASE WHEN regexp_matches(price, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$')
            THEN TRY_CAST(regexp_extract(price, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) END AS label
FROM untyped
