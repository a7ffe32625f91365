WITH entities AS (
    SELECT DISTINCT 'user' AS entity, user_id AS id, user_id, user_name, user_email
    FROM flat_records
    UNION ALL BY NAME
    SELECT DISTINCT 'location' AS entity, location_id AS id, location_id, location_name
    FROM flat_records
    UNION ALL BY NAME
    SELECT DISTINCT 'pollutant' AS entity, pollutant_id AS id, pollutant_id, pollutant_name
    FROM flat_records
    UNION ALL BY NAME
    SELECT DISTINCT 'reading' AS entity, reading_id AS id, reading_id, reading_value, user_id,
           location_id, pollutant_id
    FROM flat_records
    UNION ALL BY NAME
    SELECT DISTINCT 'alert' AS entity, alert_id AS id, alert_id, alert_sensor_id, reading_id
    FROM flat_records
)
SELECT entity, user_id, user_name, user_email, location_id, location_name, reading_id,
       reading_value, pollutant_id, pollutant_name, alert_id, alert_sensor_id,
       count(*) OVER (PARTITION BY entity, id) AS variants
FROM entities
WHERE id IS NOT NULL
