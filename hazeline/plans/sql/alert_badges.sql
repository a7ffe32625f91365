WITH {{ranked_alerts}}
SELECT user_id, user_id IN (SELECT user_id FROM ranked_alerts) AS has_alerts FROM app_users
