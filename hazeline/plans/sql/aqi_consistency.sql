WITH moments AS (
    SELECT location_id, reading_time,
           last(reading_value ORDER BY received_at, reading_id)
               FILTER (pollutant_id = 'pol-aqi') AS stored_aqi,
           last(reading_value ORDER BY received_at, reading_id)
               FILTER (lower(pollutant_name) = 'pm2.5') AS pm25,
           CAST(floor(pm25 * 2.5 + 0.5) AS BIGINT) AS expected_aqi
    FROM readings LEFT JOIN pollutants USING (pollutant_id)
    WHERE location_id IS NOT NULL AND reading_time IS NOT NULL
    GROUP BY location_id, reading_time
)
SELECT *, if(pm25 IS NULL, 'no_pm25', 'differs') AS problem
FROM moments
WHERE stored_aqi IS NOT NULL AND stored_aqi IS DISTINCT FROM expected_aqi
