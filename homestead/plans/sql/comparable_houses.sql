WITH history AS (
  SELECT DISTINCT id, loc, size, rooms, bathrooms, year, price FROM base_houses
),
pairs AS (
  SELECT l.source_file, l.file_row, l.id, l.price, h.id AS comparable_id, h.price AS comparable_price,
         abs(1000 * (l.size - h.size) + 1000 * (l.rooms - h.rooms) + 500 * (l.bathrooms - h.bathrooms) - 10000 * (l.year - h.year)) AS gap,
         h.size, h.rooms, h.bathrooms, h.year
  FROM (SELECT DISTINCT * FROM house_listings) l JOIN history h ON h.loc = l.loc
  WHERE l.id IS NULL OR h.id IS NULL OR h.id <> l.id
)
SELECT source_file, file_row, id, price,
       row_number() OVER (
         PARTITION BY source_file, file_row
         ORDER BY gap, comparable_id NULLS LAST, size, rooms, bathrooms, year, comparable_price NULLS LAST
       ) AS rank,
       comparable_id, comparable_price, gap
FROM pairs QUALIFY rank <= 3
