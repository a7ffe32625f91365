SELECT 'readings' AS table_name, reading_id AS row_id, reading_time AS row_time, location_id,
       pollutant_id
FROM readings
WHERE reading_id = (SELECT min(reading_id) FROM readings)
UNION ALL
SELECT 'alerts', alert_id, created_at, location_id, pollutant_id
FROM alerts
WHERE alert_id = (SELECT min(alert_id) FROM alerts)
