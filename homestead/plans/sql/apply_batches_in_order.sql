WITH tagged AS (
  SELECT id, loc, size, rooms, bathrooms, year, price, CAST(NULL AS BIGINT) AS g FROM base_houses
  UNION ALL
  SELECT id, loc, size, rooms, bathrooms, year, price, batch_no AS g FROM house_listings
),
last_group AS (SELECT max(batch_no) AS m FROM house_listings),
latest AS (SELECT id, max(g) AS lg FROM tagged WHERE id IS NOT NULL GROUP BY id),
winners AS (
  SELECT t.id, t.loc, t.size, t.rooms, t.bathrooms, t.year, t.price, t.g FROM tagged t JOIN latest l ON t.id = l.id WHERE t.g IS NOT DISTINCT FROM l.lg
  UNION ALL
  SELECT * FROM tagged WHERE id IS NULL
)
SELECT id, loc, size, rooms, bathrooms, year, price FROM winners, last_group WHERE g IS NOT DISTINCT FROM m
UNION ALL
SELECT DISTINCT id, loc, size, rooms, bathrooms, year, price FROM winners, last_group WHERE g IS DISTINCT FROM m
