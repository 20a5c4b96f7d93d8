SELECT h.id, h.size, h.loc, h.rooms, h.bathrooms, h.year, h.price, h.source_file, h.file_row, h.batch_no, h.listed_at, h.ingested_at, l.crime, l.salary
FROM house_listings h JOIN locations l ON h.loc = l.loc
