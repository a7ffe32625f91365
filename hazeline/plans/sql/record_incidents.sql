WITH {{judged_inserts}},
{{advice}},
failed AS (SELECT batch_id FROM judged_inserts WHERE is_bad)
SELECT 'manual' AS origin, row_id AS source_id, user_id, location_id, pollutant_id, rec_id,
       sensor_id, time AS created_at
FROM new_alerts ANTI JOIN failed USING (batch_id)
UNION ALL
SELECT 'automatic', row_id, user_id, location_id, pollutant_id, rec_id, NULL, changed_at
FROM new_readings
ANTI JOIN failed USING (batch_id)
JOIN pollutants USING (pollutant_id)
JOIN subscriptions USING (location_id)
LEFT JOIN advice USING (pollutant_id)
WHERE level > safe_threshold
