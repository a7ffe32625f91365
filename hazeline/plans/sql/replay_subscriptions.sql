WITH {{toggles}},
removals AS (SELECT * FROM toggles WHERE route = 'unsubscribe'),
untouched AS (SELECT * FROM subscriptions ANTI JOIN removals USING (user_id, location_id))
SELECT user_id, location_id, subscribed_at, 'stored' AS origin FROM untouched
UNION ALL
SELECT user_id, location_id, arg_min(requested_at, request_id), 'added'
FROM toggles t ANTI JOIN untouched USING (user_id, location_id)
WHERE route = 'subscribe' AND NOT EXISTS (
    SELECT 1 FROM removals r
    WHERE r.user_id = t.user_id AND r.location_id = t.location_id AND r.request_id > t.request_id
)
GROUP BY user_id, location_id
