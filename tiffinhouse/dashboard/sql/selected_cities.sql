SELECT DISTINCT city FROM (${mart_city_revenue}) WHERE city <> 'Ombrisal'
