SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM house_listings) AS listing_rows,
  (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM house_listings) AS listing_ids,
  (SELECT CAST(count(*) AS BIGINT) FROM base_houses) AS base_rows,
  (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM base_houses) AS base_ids,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT id FROM house_listings WHERE id IS NOT NULL
                                         INTERSECT SELECT DISTINCT id FROM base_houses WHERE id IS NOT NULL)) AS shared_ids
