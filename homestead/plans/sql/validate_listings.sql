SELECT source_file, file_row, id, reason IS NULL AS valid, reason
FROM (
  SELECT source_file, file_row, id,
    CASE
      WHEN loc IS NULL THEN 'loc_null'
      WHEN price IS NULL THEN 'price_null'
      WHEN NOT coalesce(size BETWEEN 50 AND 990 AND (size - 50) % 10 = 0, false) THEN 'size'
      WHEN NOT coalesce(rooms BETWEEN 1 AND 11, false) THEN 'rooms'
      WHEN NOT coalesce(bathrooms BETWEEN 1 AND 11, false) THEN 'bathrooms'
      WHEN NOT coalesce(year BETWEEN 0 AND 99, false) THEN 'year'
    END AS reason
  FROM house_listings
)
