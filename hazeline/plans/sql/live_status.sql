WITH {{live_readings}}
SELECT reading_id, location_id, pollutant_id, city_name, pollutant_name, reading_value,
       reading_time AS last_updated
FROM live_readings
