SELECT city, gmv, CAST(row_number() OVER (ORDER BY gmv DESC, city) AS INTEGER) AS city_rank
FROM (SELECT city, CAST(coalesce(sum(gmv), 0) AS BIGINT) AS gmv FROM (${mart_city_revenue}) GROUP BY city)
