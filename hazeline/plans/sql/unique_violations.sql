WITH held AS (
    SELECT 'reading_key' AS rule_name, location_id AS key_1, pollutant_id AS key_2,
           reading_time AS key_time, count(*) AS row_count
    FROM readings
    WHERE location_id IS NOT NULL AND pollutant_id IS NOT NULL AND reading_time IS NOT NULL
    GROUP BY location_id, pollutant_id, reading_time
    UNION ALL
    SELECT 'flat_key', user_id, reading_id, NULL, count(*)
    FROM flat_records WHERE user_id IS NOT NULL AND reading_id IS NOT NULL
    GROUP BY user_id, reading_id
    UNION ALL
    SELECT 'user_name', min(user_name), NULL, NULL, count(*)
    FROM app_users GROUP BY lower(strip_accents(user_name))
    UNION ALL
    SELECT 'email', min(email), NULL, NULL, count(*)
    FROM app_users GROUP BY lower(strip_accents(email))
)
SELECT * FROM held WHERE row_count > 1
