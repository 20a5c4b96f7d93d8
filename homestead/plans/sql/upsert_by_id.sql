WITH hist AS (SELECT id, loc, size, rooms, bathrooms, year, price FROM base_houses),
batch AS (SELECT id, loc, size, rooms, bathrooms, year, price FROM house_listings),
superseded AS (SELECT hist.id, hist.loc, hist.size, hist.rooms, hist.bathrooms, hist.year, hist.price FROM hist JOIN batch ON hist.id = batch.id)
SELECT * FROM (SELECT * FROM hist EXCEPT SELECT * FROM superseded)
UNION ALL
SELECT * FROM batch
