WITH {{incoming}},
raised AS (
    SELECT location_id, pollutant_id, reading_time, count(*) AS alerts
    FROM new_breaches JOIN subscriptions USING (location_id)
    GROUP BY ALL
)
SELECT location_id, pollutant_id, reading_time, last_value AS reading_value,
       coalesce(alerts, 0) AS alert_count
FROM incoming LEFT JOIN raised USING (location_id, pollutant_id, reading_time)
