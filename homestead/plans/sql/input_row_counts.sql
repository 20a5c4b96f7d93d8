SELECT 'locations' AS table_name, CAST(count(*) AS BIGINT) AS n FROM locations
UNION ALL
SELECT 'house_listings' AS table_name, CAST(count(*) AS BIGINT) AS n FROM house_listings
UNION ALL
SELECT 'base_houses' AS table_name, CAST(count(*) AS BIGINT) AS n FROM base_houses
UNION ALL
SELECT 'listing_csv_lines' AS table_name, CAST(count(*) AS BIGINT) AS n FROM listing_csv_lines
UNION ALL
SELECT 'scan_images' AS table_name, CAST(count(*) AS BIGINT) AS n FROM scan_images
