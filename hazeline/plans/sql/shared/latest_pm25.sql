{{pm25_readings}},
latest_pm25 AS (
    SELECT location_id, reading_value AS pm25, reading_time AS pm25_time,
           CAST(floor(reading_value * 2.5 + 0.5) AS BIGINT) AS aqi
    FROM pm25_readings
    WHERE reading_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id ORDER BY reading_time DESC, received_at DESC, reading_id DESC
    ) = 1
)
