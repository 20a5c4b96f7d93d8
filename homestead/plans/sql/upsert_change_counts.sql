WITH hist AS (SELECT id, loc, size, rooms, bathrooms, year, price FROM base_houses),
batch AS (SELECT h.id, h.loc, h.size, h.rooms, h.bathrooms, h.year, h.price FROM house_listings h JOIN locations l ON h.loc = l.loc),
bids AS (SELECT DISTINCT id FROM batch WHERE id IS NOT NULL),
counts AS (
  SELECT
    (SELECT count(*) FROM hist) AS history_rows,
    (SELECT count(*) FROM hist WHERE id IN (SELECT id FROM bids)) AS replaced_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM hist WHERE id IS NULL OR id NOT IN (SELECT id FROM bids))) AS kept_rows,
    (SELECT count(*) FROM batch) AS batch_rows,
    (SELECT count(*) FROM bids WHERE id IN (SELECT id FROM hist WHERE id IS NOT NULL)) AS replaced_ids
)
SELECT CAST(history_rows AS BIGINT) AS history_rows, CAST(replaced_rows AS BIGINT) AS replaced_rows,
       CAST(kept_rows AS BIGINT) AS kept_rows, CAST(batch_rows AS BIGINT) AS batch_rows,
       CAST(replaced_ids AS BIGINT) AS replaced_ids, CAST(kept_rows + batch_rows AS BIGINT) AS result_rows
FROM counts
