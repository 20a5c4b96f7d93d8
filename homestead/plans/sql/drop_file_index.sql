SELECT id, size, loc, rooms, bathrooms, year, price, source_file, batch_no, listed_at, ingested_at
FROM house_listings
