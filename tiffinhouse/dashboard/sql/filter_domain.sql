SELECT DISTINCT month, min(month) OVER () AS first_month, max(month) OVER () AS last_month,
       count(DISTINCT city) OVER () AS cities
FROM (${mart_city_revenue})
QUALIFY month IS NOT NULL
