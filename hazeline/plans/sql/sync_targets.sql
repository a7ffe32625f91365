WITH asked AS (SELECT DISTINCT request_id, location_id FROM api_requests WHERE route = 'sync_now')
SELECT l.location_id, city_name, latitude, longitude,
       count(*) FILTER (a.location_id <> '') AS named_requests, count(*) AS total_requests
FROM locations l JOIN asked a ON coalesce(a.location_id, '') IN ('', l.location_id)
GROUP BY ALL
