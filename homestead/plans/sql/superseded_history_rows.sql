SELECT h.id, h.loc, h.size, h.rooms, h.bathrooms, h.year, h.price FROM base_houses h JOIN house_listings b ON h.id = b.id
