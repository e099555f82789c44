SELECT CAST(row_number() OVER (
           ORDER BY revenue DESC NULLS LAST, restaurant_id NULLS LAST, restaurant_name NULLS LAST, city NULLS LAST,
                    cuisine NULLS LAST
       ) AS INTEGER) AS revenue_rank, *
FROM (${mart_restaurant_performance})
QUALIFY revenue_rank <= 20
