SELECT id, size, loc, rooms, bathrooms, year, price, source_file, file_row, batch_no, listed_at, ingested_at FROM house_listings
ORDER BY id, source_file, file_row
LIMIT 5
