WITH listed AS (
    SELECT month, coalesce(sales_amount, 0) AS sales,
           list_distinct([nullif(trim(name, ' '), '') FOR name IN string_split(cuisine, ',')]) AS names
    FROM (${city_orders})
    WHERE delivered
), split AS (
    SELECT month, unnest(if(len(names) > 0, names, [NULL])) AS cuisine, sales / greatest(len(names), 1) AS share
    FROM listed
)
SELECT month, cuisine, count(*) AS orders, fsum(share) AS gmv FROM split GROUP BY ALL
