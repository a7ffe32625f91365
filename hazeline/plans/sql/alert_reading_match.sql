WITH breaches AS (
    SELECT * FROM readings JOIN pollutants USING (pollutant_id) WHERE reading_value > safe_threshold
)
SELECT alert_id, sensor_id IS NOT NULL AS is_manual, reading_id, reading_value,
       (epoch_us(created_at) - epoch_us(received_at)) // 1000000 AS delay_seconds
FROM alerts a
LEFT JOIN breaches b ON a.location_id = b.location_id AND a.pollutant_id = b.pollutant_id
    AND received_at BETWEEN created_at - INTERVAL 15 MINUTE AND created_at
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY received_at DESC, reading_id DESC) = 1
