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
),
batch AS (
  SELECT CASE WHEN regexp_matches(trim(id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(id) AS BIGINT) END AS id,
         CASE WHEN regexp_matches(trim(loc), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(loc) AS BIGINT) END AS loc,
         CASE WHEN regexp_matches(trim(size), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(size) AS BIGINT) END AS size,
         CASE WHEN regexp_matches(trim(rooms), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(rooms) AS BIGINT) END AS rooms,
         CASE WHEN regexp_matches(trim(bathrooms), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(bathrooms) AS BIGINT) END AS bathrooms,
         CASE WHEN regexp_matches(trim(year), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(year) AS BIGINT) END AS year,
         CASE WHEN regexp_matches(trim(price), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(price) AS BIGINT) END AS price
  FROM untyped
),
once AS (
  SELECT DISTINCT id, loc, size, rooms, bathrooms, year, price FROM base_houses h WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.id = h.id)
  UNION ALL
  SELECT * FROM batch
),
twice AS (
  SELECT DISTINCT * FROM once o WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.id = o.id)
  UNION ALL
  SELECT * FROM batch
)
SELECT id, loc, size, rooms, bathrooms, year, price, CAST(count(*) FILTER (merge = 1) AS BIGINT) AS copies_once, CAST(count(*) FILTER (merge = 2) AS BIGINT) AS copies_twice
FROM (SELECT *, 1 AS merge FROM once UNION ALL SELECT *, 2 FROM twice)
GROUP BY id, loc, size, rooms, bathrooms, year, price
HAVING count(*) FILTER (merge = 1) <> count(*) FILTER (merge = 2)
