toggles AS (
    SELECT DISTINCT request_id, requested_at, route, user_id, location_id
    FROM api_requests
    WHERE route = 'unsubscribe' AND user_id IS NOT NULL AND location_id IS NOT NULL
       OR route = 'subscribe' AND user_id IN (SELECT user_id FROM app_users)
          AND location_id IN (SELECT location_id FROM locations)
)
