SELECT * FROM (${mart_city_revenue})
WHERE city <> 'Ombrisal' AND month BETWEEN DATE '2025-01-01' AND DATE '2025-12-01'
