WITH {{toggles}},
steps AS (
    SELECT t.location_id, route, coalesce(
        lag(route) OVER (PARTITION BY t.user_id, t.location_id ORDER BY request_id),
        if(s.user_id IS NULL, 'unsubscribe', 'subscribe')
    ) AS previous
    FROM toggles t
    LEFT JOIN subscriptions s ON s.user_id = t.user_id AND s.location_id = t.location_id
),
events AS (
    SELECT location_id, route FROM steps WHERE route <> previous
    UNION ALL
    SELECT location_id, 'stored' FROM subscriptions
)
SELECT location_id, count(*) FILTER (route = 'stored') AS subscribers_before,
       count(*) FILTER (route = 'subscribe') AS gained,
       count(*) FILTER (route = 'unsubscribe') AS lost,
       subscribers_before + gained - lost AS subscribers
FROM locations LEFT JOIN events USING (location_id)
GROUP BY location_id
