SELECT id, size, loc, rooms, bathrooms, year, price, source_file, file_row, batch_no, listed_at, ingested_at FROM house_listings
WHERE loc IS NULL OR loc NOT IN (SELECT loc FROM locations WHERE loc IS NOT NULL)
