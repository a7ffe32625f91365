SELECT pollutant_id, date_trunc('hour', reading_time) AS hour_start, count(*) AS total_readings,
       count(*) FILTER (reading_value > safe_threshold) AS breaches,
       count(*) FILTER (received_at > reading_time + INTERVAL 15 MINUTE) AS late_readings,
       {{mean_level}} AS average_level, max(reading_value) AS max_level
FROM readings JOIN pollutants USING (pollutant_id)
WHERE reading_time IS NOT NULL
GROUP BY 1, 2
