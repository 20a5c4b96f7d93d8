SELECT shard,
       CAST(row_number() OVER (PARTITION BY shard ORDER BY id NULLS FIRST, loc NULLS FIRST, size NULLS FIRST,
            rooms NULLS FIRST, bathrooms NULLS FIRST, year NULLS FIRST, price NULLS FIRST) - 1 AS BIGINT) AS index,
       id, loc, size, rooms, bathrooms, year, price
FROM (SELECT CASE WHEN id IS NULL THEN 0 ELSE ((id % 256) + 256) % 256 END AS shard, id, loc, size, rooms, bathrooms, year, price FROM base_houses)
