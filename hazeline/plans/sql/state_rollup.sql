WITH known AS (
    SELECT *, unnest(['location', 'state', 'network']) AS grain
    FROM readings JOIN locations USING (location_id) JOIN pollutants USING (pollutant_id)
)
SELECT grain, pollutant_id, if(grain = 'network', NULL, state_name) AS state_name,
       if(grain = 'location', location_id, NULL) AS location_id,
       count(*) AS total_readings, count(DISTINCT known.location_id) AS location_count,
       count(*) FILTER (reading_value > safe_threshold) AS breaches,
       {{mean_level}} AS average_level, max(reading_value) AS max_level
FROM known
GROUP BY 1, 2, 3, 4
