SELECT h.id, h.loc, h.size, h.rooms, h.bathrooms, h.year, h.price FROM house_listings h JOIN locations l ON h.loc = l.loc
