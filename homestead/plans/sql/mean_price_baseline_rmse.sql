WITH merged AS (
WITH hist AS (SELECT id, loc, size, rooms, bathrooms, year, price FROM base_houses),
batch AS (SELECT h.id, h.loc, h.size, h.rooms, h.bathrooms, h.year, h.price FROM house_listings h JOIN locations l ON h.loc = l.loc),
superseded AS (SELECT hist.id, hist.loc, hist.size, hist.rooms, hist.bathrooms, hist.year, hist.price FROM hist JOIN batch ON hist.id = batch.id)
SELECT * FROM (SELECT * FROM hist EXCEPT SELECT * FROM superseded)
UNION ALL
SELECT * FROM batch
),
sides AS (SELECT CAST(price AS DOUBLE) AS y, coalesce((CAST('0x' || substr(md5('10:split:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % 100) < 60, false) AS t FROM merged WHERE price IS NOT NULL),
mean AS (SELECT avg(y) AS m FROM sides WHERE t)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM sides WHERE t) AS n_train,
       (SELECT CAST(count(*) AS BIGINT) FROM sides WHERE NOT t) AS n_test,
       (SELECT m FROM mean) AS train_mean,
       (SELECT sqrt(avg((y - (SELECT m FROM mean)) * (y - (SELECT m FROM mean)))) FROM sides WHERE NOT t) AS rmse
