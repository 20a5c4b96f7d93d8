SELECT id, [CAST(size AS DOUBLE), CAST(rooms AS DOUBLE), CAST(bathrooms AS DOUBLE), CAST(year AS DOUBLE)] AS features,
       CAST(price AS DOUBLE) AS label
FROM base_houses
