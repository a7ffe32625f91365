WITH {{final_versions}},
pairs AS (
    SELECT r.location_id, r.pollutant_id, r.reading_time, r.reading_value AS own_value,
           r.safe_threshold, e.reading_value
    FROM final_versions r
    JOIN final_versions e ON e.location_id = r.location_id AND e.pollutant_id = r.pollutant_id
        AND e.reading_time > r.reading_time - INTERVAL 24 HOUR AND e.reading_time <= r.reading_time
),
means AS (
    SELECT location_id, pollutant_id, reading_time, own_value, safe_threshold,
           count(*) AS day_readings, {{mean_level}} AS day_average
    FROM pairs
    GROUP BY 1, 2, 3, 4, 5
)
SELECT location_id, pollutant_id, reading_time, own_value AS reading_value, day_readings,
       day_average, (day_average > safe_threshold) IS TRUE AS is_sustained
FROM means
