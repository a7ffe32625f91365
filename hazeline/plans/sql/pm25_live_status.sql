WITH {{live_readings}}
SELECT reading_id, location_id, city_name, pollutant_name, reading_value,
       reading_time AS last_updated
FROM live_readings
WHERE lower(pollutant_name) = 'pm2.5'
