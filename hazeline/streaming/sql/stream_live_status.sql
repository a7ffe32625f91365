SELECT location_id, pollutant_id, city_name, pollutant_name, reading_id, reading_value,
       reading_time AS last_updated
FROM readings JOIN locations USING (location_id) JOIN pollutants USING (pollutant_id)
WHERE reading_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location_id, pollutant_id
    ORDER BY reading_time DESC, received_at DESC, reading_id DESC
) = 1
