SELECT source_file, min(batch_no) AS batch_no, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT id) AS BIGINT) AS n_ids, min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM house_listings
GROUP BY source_file
