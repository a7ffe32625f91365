WITH {{plausible_readings}},
means AS (
    SELECT location_id, {{main_levels}}
    FROM plausible_readings JOIN locations USING (location_id)
    GROUP BY ALL
)
SELECT * FROM means WHERE COLUMNS(*) IS NOT NULL
