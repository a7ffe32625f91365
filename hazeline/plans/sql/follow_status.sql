SELECT DISTINCT r.user_id, r.location_id, s.user_id IS NOT NULL AS is_following,
       CASE WHEN r.user_id IS NULL THEN 'login' WHEN is_following THEN 'unsubscribe'
            ELSE 'subscribe' END AS next_action
FROM api_requests r
LEFT JOIN subscriptions s ON s.user_id = r.user_id AND s.location_id = r.location_id
WHERE route = 'view' AND r.location_id IS NOT NULL
