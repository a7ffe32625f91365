WITH {{first_versions}},
{{advice}}
SELECT {{alert_id}} AS alert_id, reading_id, user_id, location_id, pollutant_id, rec_id,
       CAST(NULL AS VARCHAR) AS sensor_id, received_at AS created_at
FROM first_versions
JOIN pollutants USING (pollutant_id)
JOIN subscriptions USING (location_id)
LEFT JOIN advice USING (pollutant_id)
WHERE reading_value > safe_threshold
