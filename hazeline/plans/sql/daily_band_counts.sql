WITH {{dashboard_keys}}
SELECT CAST(reading_time AS DATE) AS report_date, pollutant_key,
       if(reading_value > high, 'Fair', if(reading_value > low, 'Moderate', 'Optimal')) AS band,
       count(*) AS total_readings, count(DISTINCT location_id) AS location_count
FROM readings JOIN dashboard_keys USING (pollutant_id) LEFT JOIN cuts USING (pollutant_key)
WHERE reading_time IS NOT NULL
GROUP BY ALL
