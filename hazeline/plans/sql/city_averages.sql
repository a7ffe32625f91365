WITH {{cities}},
{{substances}}
SELECT city_name, pollutant_name, {{mean_level}} AS average_level, count(*) AS total_readings
FROM readings JOIN cities USING (location_id) JOIN substances USING (pollutant_id)
GROUP BY city_name, pollutant_name
HAVING average_level > 0
