SELECT loc, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions, count(*) > 1 AS conflicting
FROM (SELECT loc, crime, salary, count(*) AS n FROM locations GROUP BY loc, crime, salary)
GROUP BY loc
HAVING sum(n) > 1
