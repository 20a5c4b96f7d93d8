WITH versions AS (
  SELECT id, count(*) AS n FROM house_listings GROUP BY id, size, loc, rooms, bathrooms, year, price
),
per_id AS (SELECT id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions FROM versions GROUP BY id),
spans AS (
  SELECT id, CAST(count(DISTINCT source_file) AS BIGINT) AS n_files, min(batch_no) AS first_batch, max(batch_no) AS last_batch
  FROM house_listings GROUP BY id
)
SELECT p.id, p.n_rows, p.n_versions, s.n_files, s.first_batch, s.last_batch
FROM per_id p JOIN spans s ON p.id IS NOT DISTINCT FROM s.id
WHERE p.n_rows > 1
