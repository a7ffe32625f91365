WITH claims (determinant, id_value, dependents) AS (
    SELECT 'user_id', user_id, [user_name, user_email] FROM flat_records
    UNION ALL SELECT 'location_id', location_id, [location_name] FROM flat_records
    UNION ALL SELECT 'pollutant_id', pollutant_id, [pollutant_name] FROM flat_records
    UNION ALL SELECT 'reading_id', reading_id,
                     [CAST(reading_value AS VARCHAR), location_id, pollutant_id] FROM flat_records
    UNION ALL SELECT 'alert_id', alert_id, [alert_sensor_id, reading_id] FROM flat_records
)
SELECT determinant, id_value, count(DISTINCT dependents) AS variants, count(*) AS row_count
FROM claims
WHERE id_value IS NOT NULL
GROUP BY determinant, id_value
HAVING variants > 1
