WITH {{first_versions}},
{{limit_starts}},
{{advice}},
judged AS (
    SELECT r.*, safe_threshold
    FROM first_versions r
    ASOF JOIN limit_starts h ON h.pollutant_id = r.pollutant_id AND r.received_at >= h.valid_from
)
SELECT reading_id, user_id, location_id, pollutant_id, safe_threshold, rec_id,
       received_at AS created_at
FROM judged JOIN subscriptions USING (location_id) LEFT JOIN advice USING (pollutant_id)
WHERE reading_value > safe_threshold AND coalesce(subscribed_at <= received_at, true)
