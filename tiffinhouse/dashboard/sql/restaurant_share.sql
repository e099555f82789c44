WITH shown AS (
    SELECT *, coalesce(revenue, 0) AS own, nullif(sum(revenue) OVER (), 0) AS joint
    FROM (${top_restaurants})
    WHERE trim(split_part(city, ',', -1), ' ') IN (${selected_cities})
)
SELECT revenue_rank, restaurant_id, restaurant_name, city, revenue,
       sign(own) * sign(joint) * ((2000 * abs(own) + abs(joint)) // (2 * abs(joint))) / 10 AS share_pct
FROM shown
