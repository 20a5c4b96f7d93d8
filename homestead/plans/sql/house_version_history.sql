WITH versions AS (
  SELECT DISTINCT id, loc, size, rooms, bathrooms, year, price, CAST(NULL AS BIGINT) AS from_batch FROM base_houses
  UNION ALL
  SELECT DISTINCT id, loc, size, rooms, bathrooms, year, price, batch_no FROM house_listings
),
batches AS (SELECT DISTINCT id, batch_no FROM house_listings)
SELECT v.id, loc, size, rooms, bathrooms, year, price, from_batch, min(b.batch_no) AS to_batch
FROM versions v LEFT JOIN batches b ON b.id = v.id AND (from_batch IS NULL OR b.batch_no > from_batch)
GROUP BY ALL
