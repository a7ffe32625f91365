SELECT u.user_id,
       coalesce(list(location_id ORDER BY location_id) FILTER (location_id IS NOT NULL), [])
           AS location_ids,
       CAST(count(location_id) AS INTEGER) AS location_count
FROM app_users u LEFT JOIN subscriptions USING (user_id)
GROUP BY u.user_id
