SELECT path, length, content FROM scan_images
WHERE length > 0 AND regexp_matches(regexp_extract(path, '[^/]*$'), '^img[^/]*$')
