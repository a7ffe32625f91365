WITH {{cities}},
{{substances}},
{{final_versions}},
counted AS (
    SELECT * FROM readings
    WHERE reading_time IS NULL OR reading_id IN (SELECT reading_id FROM final_versions)
)
SELECT city_name, pollutant_name, {{mean_level}} AS average_level, count(*) AS total_readings
FROM counted JOIN cities USING (location_id) JOIN substances USING (pollutant_id)
GROUP BY city_name, pollutant_name
HAVING average_level > 0
