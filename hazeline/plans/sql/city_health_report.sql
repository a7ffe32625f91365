WITH {{substances}}
SELECT location_id, pollutant_name, CAST({{mean_level}} AS DECIMAL(10, 2)) AS city_average
FROM readings JOIN substances USING (pollutant_id)
WHERE location_id IS NOT NULL
GROUP BY location_id, pollutant_name
