SELECT CAST(count(*) AS BIGINT) AS n,
       sqrt(avg(power(CAST(1000 * size + 1000 * rooms + 500 * bathrooms + 10000 * (99 - year) + 302500 AS DOUBLE) - CAST(price AS DOUBLE), 2))) AS rmse
FROM base_houses
