WITH original AS (
    SELECT DISTINCT * FROM flat_records
    WHERE user_id IS NOT NULL AND location_id IS NOT NULL AND reading_id IS NOT NULL
      AND pollutant_id IS NOT NULL
),
rejoined AS (
    SELECT user_id, user_name, user_email, location_id, location_name, reading_id, reading_value,
           pollutant_id, pollutant_name, alert_id, alert_sensor_id
    FROM (
        SELECT DISTINCT reading_id, reading_value, user_id, location_id, pollutant_id FROM original
    )
    JOIN (SELECT DISTINCT user_id, user_name, user_email FROM original) USING (user_id)
    JOIN (SELECT DISTINCT location_id, location_name FROM original) USING (location_id)
    JOIN (SELECT DISTINCT pollutant_id, pollutant_name FROM original) USING (pollutant_id)
    LEFT JOIN (
        SELECT DISTINCT alert_id, alert_sensor_id, reading_id FROM original
        WHERE alert_id IS NOT NULL
    ) USING (reading_id)
),
counts AS (
    SELECT (SELECT count(*) FROM original) AS original_rows,
           (SELECT count(*) FROM rejoined) AS rejoined_rows,
           (SELECT count(*) FROM (FROM original EXCEPT FROM rejoined)) AS missing_rows,
           (SELECT count(*) FROM (FROM rejoined EXCEPT FROM original)) AS spurious_rows
)
SELECT *, missing_rows + spurious_rows = 0 AS is_lossless FROM counts
