WITH {{pm25_readings}}
SELECT (SELECT min(pollutant_name) FROM pollutants WHERE lower(pollutant_name) = 'pm2.5')
           AS pollutant_name,
       CAST({{mean_level}} AS DECIMAL(10, 2)) AS avg_level,
       max(reading_value) AS max_level, min(reading_value) AS min_level, count(*) AS total_readings
FROM pm25_readings
HAVING count(*) > 0
