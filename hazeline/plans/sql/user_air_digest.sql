WITH {{latest_pm25}},
worst AS (
    SELECT user_id, location_id, coalesce(aqi, 0) AS worst_aqi,
           count(*) OVER (PARTITION BY user_id) AS places
    FROM subscriptions JOIN locations USING (location_id) LEFT JOIN latest_pm25 USING (location_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY worst_aqi DESC, location_id) = 1
)
SELECT user_id, coalesce(places, 0) AS followed, location_id AS worst_location_id, worst_aqi,
       CASE WHEN worst_aqi <= 50 THEN 'Optimal' WHEN worst_aqi <= 100 THEN 'Moderate'
            WHEN worst_aqi > 100 THEN 'Fair' END AS worst_band,
       (SELECT count(*) FROM alerts a
        WHERE a.user_id = u.user_id AND created_at > TIMESTAMP '2025-03-31') AS recent_alerts
FROM app_users u LEFT JOIN worst USING (user_id)
