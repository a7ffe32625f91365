WITH {{cities}},
{{pm25_readings}},
means AS (
    SELECT city_name, CAST({{mean_level}} AS DECIMAL(10, 2)) AS avg_pm25, count(*) AS total_readings
    FROM pm25_readings JOIN cities USING (location_id)
    GROUP BY city_name
)
SELECT *, row_number() OVER (ORDER BY avg_pm25 DESC, city_name) AS worst_rank
FROM means
WHERE avg_pm25 > 30
