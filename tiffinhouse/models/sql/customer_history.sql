WITH loads AS (
    SELECT DISTINCT ON (user_id, loaded_at) *,
           (name, email, age, gender, marital_status, occupation, monthly_income, educational_qualifications,
            family_size) AS profile
    FROM raw_users
    WHERE user_id IS NOT NULL
    ORDER BY COLUMNS(*) DESC NULLS LAST
), changes AS (
    SELECT * FROM loads QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY loaded_at)
)
SELECT user_id AS customer_id, name AS customer_name, email, age,
       coalesce(['Gen Z', 'Millennial', 'Gen X', 'Boomer'][1 + (age >= 25)::INT + (age >= 40)::INT + (age >= 55)::INT],
                'Unknown') AS age_segment,
       gender, marital_status, occupation, monthly_income, educational_qualifications AS education, family_size,
       loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY user_id ORDER BY loaded_at) AS valid_to
FROM changes
