WITH weekly AS (
  SELECT loc, CAST(date_trunc('week', listed_at) AS DATE) AS week,
         count(*) AS n_listings, median(price) AS median_price
  FROM (SELECT DISTINCT * FROM house_listings)
  WHERE loc IS NOT NULL AND price IS NOT NULL AND listed_at IS NOT NULL
  GROUP BY ALL
)
SELECT loc, week, n_listings, median_price,
       lag(week) OVER w AS previous_week,
       median_price - lag(median_price) OVER w AS change
FROM weekly WINDOW w AS (PARTITION BY loc ORDER BY week)
