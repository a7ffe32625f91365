WITH {{cities}},
pm25_readings AS (
    SELECT readings.* FROM readings JOIN pollutants USING (pollutant_id)
    WHERE translate(lower(strip_accents(pollutant_name)), '₂₅', '25') = 'pm2.5'
),
danger AS (
    SELECT city_name, (max(reading_time) > TIMESTAMP '2025-03-31') IS TRUE AS recently_checked
    FROM readings JOIN cities USING (location_id)
    GROUP BY city_name
    HAVING max(reading_value) > 100
),
marked AS (
    SELECT *, reading_time = max(reading_time) OVER (PARTITION BY location_id, pollutant_id) AS live
    FROM pm25_readings JOIN cities USING (location_id)
),
pm25 AS (
    SELECT city_name, max(reading_value) FILTER (live) AS live_pm25, {{mean_level}} AS mean,
           count(*) AS n
    FROM marked
    GROUP BY city_name
)
SELECT city_name, recently_checked, live_pm25, if(mean > 0, mean, NULL) AS average_pm25,
       if(mean > 0, n, NULL) AS total_readings
FROM danger LEFT JOIN pm25 USING (city_name)
