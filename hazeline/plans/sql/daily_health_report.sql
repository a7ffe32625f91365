WITH {{final_versions}},
days AS (
    SELECT location_id, pollutant_id, CAST(reading_time AS DATE) AS report_date,
           count(*) AS total_readings, CAST({{mean_level}} AS DECIMAL(10, 2)) AS avg_level,
           min(reading_value) AS min_level, max(reading_value) AS max_level,
           count(*) FILTER (reading_value > safe_threshold) AS breaches
    FROM final_versions SEMI JOIN locations USING (location_id)
    GROUP BY 1, 2, 3
)
SELECT d.*, d.avg_level - before.avg_level AS day_change
FROM days d
LEFT JOIN days before ON before.location_id = d.location_id AND before.pollutant_id = d.pollutant_id
    AND before.report_date = d.report_date - 1
