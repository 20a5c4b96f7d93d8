SELECT id, loc, size, rooms, bathrooms, year, price FROM base_houses
UNION ALL
SELECT id, loc, size, rooms, bathrooms, year, price FROM house_listings
