WITH {{loaded_tables}},
loaded_pollutants AS (
    SELECT pollutant_id, pollutant_name, safe_threshold FROM pollutants
    UNION ALL
    SELECT 'pol-aqi', 'AQI', 100 WHERE 'pol-aqi' NOT IN (SELECT pollutant_id FROM pollutants)
)
FROM (
    WITH pollutants AS (FROM loaded_pollutants),
    readings AS (FROM r),
    {{incoming}},
    measured AS (
        SELECT location_id, count(*) AS n,
               arg_max(coalesce(last_value, reading_value), reading_time)
                   FILTER (pollutant_id = 'pol-aqi') AS latest_aqi
        FROM readings FULL JOIN incoming USING (location_id, pollutant_id, reading_time)
        GROUP BY ALL
    ),
    alerted AS (
        SELECT location_id, count(*) AS n
        FROM (
            SELECT location_id FROM a
            UNION ALL
            SELECT location_id FROM new_breaches JOIN s USING (location_id)
        )
        GROUP BY ALL
    )
    SELECT location_id, coalesce(measured.n, 0) AS total_readings,
           coalesce(alerted.n, 0) AS total_alerts, latest_aqi
    FROM locations LEFT JOIN measured USING (location_id) LEFT JOIN alerted USING (location_id)
)
