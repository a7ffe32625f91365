SELECT reading_id, reading_time, reading_value, location_id, pollutant_id, safe_threshold
FROM readings JOIN pollutants USING (pollutant_id)
WHERE reading_value > safe_threshold
