SELECT *, id % 256 AS shard, CAST(row_number() OVER (PARTITION BY id % 256 ORDER BY id) - 1 AS BIGINT) AS index
FROM (WITH ids AS (SELECT range AS id FROM range((SELECT count(*) FROM house_listings))),
houses AS (
  SELECT id,
         (CAST('0x' || substr(md5('10:loc:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % (SELECT max(loc) + 1 FROM locations)) AS loc,
         50 + 10 * (CAST('0x' || substr(md5('10:size:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % 95) AS size,
         1 + (CAST('0x' || substr(md5('10:rooms:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % 11) AS rooms,
         1 + (CAST('0x' || substr(md5('10:bathrooms:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % 11) AS bathrooms,
         (CAST('0x' || substr(md5('10:year:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % 100) AS year
  FROM ids
),
located AS (
  SELECT *, 1 + (CAST('0x' || substr(md5('10:crime:' || CAST(loc AS VARCHAR)), 1, 8) AS BIGINT) % 10) AS crime, 20 + 10 * (CAST('0x' || substr(md5('10:salary:' || CAST(loc AS VARCHAR)), 1, 8) AS BIGINT) % 8) AS salary FROM houses
)
SELECT id, loc, size, rooms, bathrooms, year, 1000 * size + 5000 * salary + 5000 * crime + 1000 * rooms + 500 * bathrooms + 10000 * (99 - year) AS price
FROM located
)
