WITH {{first_versions}}
SELECT location_id, count(*) AS total_readings,
       count(*) FILTER (reading_value > safe_threshold) AS breaches_now,
       count(*) FILTER (reading_value > 25) AS breaches_at_25,
       coalesce(any_value(followers), 0) AS subscribers,
       (breaches_at_25 - breaches_now) * subscribers AS extra_alerts
FROM first_versions
JOIN pollutants USING (pollutant_id)
LEFT JOIN (SELECT location_id, count(*) AS followers FROM subscriptions GROUP BY ALL)
    USING (location_id)
WHERE lower(pollutant_name) = 'pm2.5' AND location_id IS NOT NULL
GROUP BY location_id
