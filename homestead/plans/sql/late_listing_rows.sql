SELECT source_file, file_row, id, batch_no, listed_at,
       CAST(floor((epoch_us(start_at) - epoch_us(listed_at)) / 86400000000.0) AS BIGINT) AS days_late
FROM (
  SELECT *, make_timestamp(epoch_us(TIMESTAMPTZ '2026-01-05 00:00:00+00') + batch_no * 7 * 86400000000) AS start_at
  FROM house_listings
)
WHERE epoch_us(listed_at) < epoch_us(start_at)
