-- Brute force: every subset of up to four dishes of every basket.
WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, f_id FROM raw_order_items WHERE order_id IS NOT NULL AND f_id IS NOT NULL
), shares AS (
    SELECT *, count(DISTINCT order_id) OVER () AS n, count(*) OVER (PARTITION BY f_id) / n AS share
    FROM contents
), subsets (order_id, last_dish, dishes, set_size, chance, n) AS (
    SELECT order_id, f_id, f_id, 1, share, n FROM shares
    UNION ALL
    SELECT order_id, f_id, dishes || '+' || f_id, set_size + 1, chance * share, shares.n
    FROM subsets
    JOIN shares USING (order_id)
    WHERE f_id > last_dish AND set_size < 4
)
SELECT dishes, set_size, count(*) AS baskets, count(*) / n / any_value(chance) AS lift
FROM subsets
WHERE set_size > 1
GROUP BY dishes, set_size, n
HAVING baskets >= 3 AND baskets * 2000 >= n
