SELECT source_file, file_row, min(id) AS id, CAST(count(*) AS BIGINT) AS copies
FROM house_listings
GROUP BY source_file, file_row
HAVING count(*) > 1
