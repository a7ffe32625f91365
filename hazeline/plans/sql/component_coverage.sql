WITH {{responses}}
SELECT component_key, pollutant_id, count(*) AS payload_count,
       count(DISTINCT location_id) AS location_count, count(*) - count(reading_value) AS bad_values
FROM sent_components
GROUP BY ALL
