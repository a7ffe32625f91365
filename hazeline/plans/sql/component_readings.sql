WITH {{responses}}
SELECT fetch_seq, component_key, location_id, pollutant_id, reading_time, reading_value
FROM sent_components
WHERE pollutant_id IS NOT NULL AND reading_value IS NOT NULL
