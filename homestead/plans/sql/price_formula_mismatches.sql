SELECT id, source_file, file_row, loc, price, expected_price
FROM (
  SELECT h.id, h.source_file, h.file_row, h.loc, h.price,
    1000 * h.size + 5000 * l.salary + 5000 * l.crime + 1000 * h.rooms + 500 * h.bathrooms + 10000 * (99 - h.year) AS expected_price
  FROM house_listings h JOIN locations l ON h.loc = l.loc
)
WHERE price IS NULL OR expected_price IS NULL OR price <> expected_price
