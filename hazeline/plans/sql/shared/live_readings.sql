live_readings AS (
    SELECT * FROM readings r
    JOIN locations USING (location_id)
    JOIN pollutants USING (pollutant_id)
    WHERE reading_time = (
        SELECT max(reading_time) FROM readings o
        WHERE o.location_id = r.location_id AND o.pollutant_id = r.pollutant_id
    )
)
