SELECT id, loc, size, rooms, bathrooms, year, price, coalesce((CAST('0x' || substr(md5('10:split:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % 100) < 60, false) AS in_train
FROM base_houses
