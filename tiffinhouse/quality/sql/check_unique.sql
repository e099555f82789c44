SELECT table_name, key AS unique_field, count(key) AS n_records
FROM (${table_keys})
GROUP BY ALL
HAVING n_records > 1
