SELECT loc, CAST(count(*) AS BIGINT) AS n_rows,
       count(*) / (SELECT count(*) FROM house_listings)::DOUBLE AS share
FROM house_listings
GROUP BY loc
