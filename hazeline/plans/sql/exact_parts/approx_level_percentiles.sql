SELECT pollutant_id, CAST(date_trunc('month', reading_time) AS DATE) AS month_start,
       list(reading_value ORDER BY reading_value) AS sorted_values
FROM readings JOIN pollutants USING (pollutant_id)
WHERE reading_time IS NOT NULL
GROUP BY ALL
