WITH submitted AS (
    SELECT DISTINCT change_seq, row_id, reading.location_id, reading.pollutant_id,
           reading.reading_time, {{submitted_level}} AS level
    FROM change_feed
    WHERE is_committed AND op = 'upsert_reading' AND row_id IS NOT NULL
),
folded AS (
    SELECT location_id, pollutant_id, reading_time, arg_min(row_id, change_seq) AS row_id,
           arg_max(level, change_seq) AS level, max(change_seq) AS last_seq
    FROM submitted
    WHERE level IS NOT NULL
    GROUP BY location_id, pollutant_id, reading_time,
             if(location_id IS NULL OR pollutant_id IS NULL OR reading_time IS NULL, change_seq, 0)
)
SELECT coalesce(reading_id, row_id) AS reading_id, last_seq AS change_seq, location_id,
       pollutant_id, reading_time, coalesce(level, reading_value) AS reading_value,
       CASE WHEN last_seq IS NULL THEN 'kept' WHEN readings.reading_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM readings FULL JOIN folded USING (location_id, pollutant_id, reading_time)
