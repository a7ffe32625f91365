WITH {{plausible_readings}},
observations AS (
    SELECT location_id, reading_time, {{main_levels}} FROM plausible_readings GROUP BY ALL
)
SELECT location_id, reading_time, pm25 AS actual_pm25,
       if(pm25 IS NULL, 'missing', if(reading_time < '2025-03-25', 'train', 'test')) AS split
FROM observations
WHERE pm10 IS NOT NULL AND reading_time IS NOT NULL
