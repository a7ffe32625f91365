WITH {{cities}},
findings AS (
    SELECT city_name, unnest([
        if(max(reading_value) > 100, 'DANGER_LEVEL_HIGH', NULL),
        if(max(reading_time) > TIMESTAMP '2025-03-31', 'RECENTLY_CHECKED', NULL)
    ]) AS monitoring_priority
    FROM readings JOIN cities USING (location_id)
    GROUP BY city_name
)
SELECT * FROM findings WHERE monitoring_priority IS NOT NULL
