WITH {{incoming}}
SELECT fetch_seq, location_id, pollutant_id, reading_time, reading_value
FROM sent_values
WHERE position = 0 AND reading_value IS NOT NULL
