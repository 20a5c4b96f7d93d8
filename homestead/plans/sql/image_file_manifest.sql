SELECT path, regexp_extract(path, '[^/]*$') AS name, length, modification_time
FROM scan_images WHERE length > 0
