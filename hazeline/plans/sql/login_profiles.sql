SELECT request_id, u.user_id IS NOT NULL AS is_found, u.user_id, u.user_name, u.email,
       if(full_name <> '', full_name, u.user_name) AS display_name
FROM api_requests r
LEFT JOIN app_users u ON lower(strip_accents(u.email)) = lower(strip_accents(r.email))
WHERE route = 'login'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY u.user_id) = 1
