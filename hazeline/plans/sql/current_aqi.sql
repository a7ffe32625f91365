WITH {{latest_pm25}}
SELECT location_id, city_name, coalesce(aqi, 0) AS aqi, pm25, pm25_time, (
    SELECT CAST(count(DISTINCT pollutant_id) AS INTEGER)
    FROM readings r JOIN pollutants USING (pollutant_id)
    WHERE r.location_id = l.location_id AND reading_time IS NOT NULL
) AS pollutant_count
FROM locations l LEFT JOIN latest_pm25 USING (location_id)
