WITH submitted AS (
    SELECT DISTINCT change_seq, row_id, changed_at, reading.location_id, reading.pollutant_id,
           reading.reading_time, {{submitted_level}} AS level
    FROM change_feed
    WHERE is_committed AND op = 'upsert_reading' AND row_id IS NOT NULL
),
inserts AS (
    SELECT * FROM submitted ANTI JOIN readings USING (location_id, pollutant_id, reading_time)
    WHERE level IS NOT NULL
    QUALIFY reading_time IS NULL
         OR change_seq = min(change_seq) OVER (PARTITION BY location_id, pollutant_id, reading_time)
),
{{advice}}
SELECT md5(concat_ws(':', 'correction', strlen(change_seq::VARCHAR), strlen(user_id), change_seq,
                     user_id)) AS alert_id,
       change_seq, row_id AS reading_id, user_id, location_id, pollutant_id, reading_time,
       level AS reading_value, rec_id, changed_at AS created_at
FROM inserts
JOIN pollutants USING (pollutant_id)
JOIN subscriptions USING (location_id)
LEFT JOIN advice USING (pollutant_id)
WHERE level > safe_threshold
