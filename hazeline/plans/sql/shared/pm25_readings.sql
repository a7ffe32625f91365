pm25_readings AS (
    SELECT * FROM readings JOIN pollutants USING (pollutant_id)
    WHERE lower(pollutant_name) = 'pm2.5'
)
