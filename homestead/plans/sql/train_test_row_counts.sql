WITH merged AS (
WITH hist AS (SELECT id, loc, size, rooms, bathrooms, year, price FROM base_houses),
batch AS (SELECT h.id, h.loc, h.size, h.rooms, h.bathrooms, h.year, h.price FROM house_listings h JOIN locations l ON h.loc = l.loc),
superseded AS (SELECT hist.id, hist.loc, hist.size, hist.rooms, hist.bathrooms, hist.year, hist.price FROM hist JOIN batch ON hist.id = batch.id)
SELECT * FROM (SELECT * FROM hist EXCEPT SELECT * FROM superseded)
UNION ALL
SELECT * FROM batch
)
SELECT CASE WHEN coalesce((CAST('0x' || substr(md5('10:split:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % 100) < 60, false) THEN 'train' ELSE 'test' END AS part,
       CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS n_null_label
FROM merged
GROUP BY 1
