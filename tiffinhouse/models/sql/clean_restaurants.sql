SELECT id AS restaurant_id, name AS restaurant_name,
       trim(if(ends_with(city, ','), city, split_part(city, ',', -1)), ' ') AS city,
       CASE WHEN regexp_full_match(rating, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
            THEN TRY_CAST(round(TRY_CAST(rating AS DECIMAL(38, 20)), 1) AS DECIMAL(3, 1)) END AS rating,
       TRY_CAST(regexp_extract(rating_count, '[0-9]+') AS BIGINT) AS rating_count,
       TRY_CAST(regexp_extract(cost, '[0-9]+') AS BIGINT) AS cost_for_two,
       cuisine, lic_no AS license_no
FROM raw_restaurants
WHERE id IS NOT NULL
