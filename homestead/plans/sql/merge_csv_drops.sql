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
classified AS (
  SELECT file, line_no, line, coalesce(len(fields) = len(names), false) AS count_ok,
         CASE WHEN regexp_matches(trim(CASE WHEN coalesce(list_position(names, 'index'), 0) > 0 THEN fields[list_position(names, 'index')] END), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(CASE WHEN coalesce(list_position(names, 'index'), 0) > 0 THEN fields[list_position(names, 'index')] END) AS BIGINT) END AS "index", CASE WHEN regexp_matches(trim(CASE WHEN coalesce(list_position(names, 'id'), 0) > 0 THEN fields[list_position(names, 'id')] END), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(CASE WHEN coalesce(list_position(names, 'id'), 0) > 0 THEN fields[list_position(names, 'id')] END) AS BIGINT) END AS id, CASE WHEN regexp_matches(trim(CASE WHEN coalesce(list_position(names, 'size'), 0) > 0 THEN fields[list_position(names, 'size')] END), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(CASE WHEN coalesce(list_position(names, 'size'), 0) > 0 THEN fields[list_position(names, 'size')] END) AS BIGINT) END AS size, CASE WHEN regexp_matches(trim(CASE WHEN coalesce(list_position(names, 'loc'), 0) > 0 THEN fields[list_position(names, 'loc')] END), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(CASE WHEN coalesce(list_position(names, 'loc'), 0) > 0 THEN fields[list_position(names, 'loc')] END) AS BIGINT) END AS loc, CASE WHEN regexp_matches(trim(CASE WHEN coalesce(list_position(names, 'rooms'), 0) > 0 THEN fields[list_position(names, 'rooms')] END), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(CASE WHEN coalesce(list_position(names, 'rooms'), 0) > 0 THEN fields[list_position(names, 'rooms')] END) AS BIGINT) END AS rooms, CASE WHEN regexp_matches(trim(CASE WHEN coalesce(list_position(names, 'bathrooms'), 0) > 0 THEN fields[list_position(names, 'bathrooms')] END), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(CASE WHEN coalesce(list_position(names, 'bathrooms'), 0) > 0 THEN fields[list_position(names, 'bathrooms')] END) AS BIGINT) END AS bathrooms, CASE WHEN regexp_matches(trim(CASE WHEN coalesce(list_position(names, 'year'), 0) > 0 THEN fields[list_position(names, 'year')] END), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(CASE WHEN coalesce(list_position(names, 'year'), 0) > 0 THEN fields[list_position(names, 'year')] END) AS BIGINT) END AS year, CASE WHEN regexp_matches(trim(CASE WHEN coalesce(list_position(names, 'price'), 0) > 0 THEN fields[list_position(names, 'price')] END), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(CASE WHEN coalesce(list_position(names, 'price'), 0) > 0 THEN fields[list_position(names, 'price')] END) AS BIGINT) END AS price
  FROM data
),
reasoned AS (
  SELECT *, CASE WHEN NOT count_ok THEN 'field_count'
                 WHEN "index" IS NULL OR id IS NULL OR size IS NULL OR loc IS NULL OR rooms IS NULL OR bathrooms IS NULL OR year IS NULL OR price IS NULL THEN 'bad_value' END AS reason
  FROM classified
),
hist AS (SELECT id, loc, size, rooms, bathrooms, year, price FROM base_houses),
batch AS (SELECT r.id, r.loc, r.size, r.rooms, r.bathrooms, r.year, r.price FROM reasoned r JOIN locations l ON r.loc = l.loc WHERE r.reason IS NULL),
superseded AS (SELECT hist.id, hist.loc, hist.size, hist.rooms, hist.bathrooms, hist.year, hist.price FROM hist JOIN batch ON hist.id = batch.id)
SELECT * FROM (SELECT * FROM hist EXCEPT SELECT * FROM superseded)
UNION ALL
SELECT * FROM batch
