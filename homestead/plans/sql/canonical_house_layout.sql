SELECT id, loc, size, rooms, bathrooms, year, price FROM base_houses
