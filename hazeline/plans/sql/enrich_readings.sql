SELECT reading_id, reading_time, reading_value, location_id, pollutant_id, city_name, state_name,
       pollutant_name, unit, safe_threshold
FROM readings JOIN locations USING (location_id) JOIN pollutants USING (pollutant_id)
