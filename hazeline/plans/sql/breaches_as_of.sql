WITH {{limit_starts}}
SELECT reading_id, r.pollutant_id, reading_value, received_at, safe_threshold, valid_from,
       CASE WHEN safe_threshold IS NULL THEN 'no_limit'
            WHEN reading_value > safe_threshold THEN 'breach' ELSE 'safe' END AS verdict
FROM readings r
ASOF LEFT JOIN limit_starts h ON h.pollutant_id = r.pollutant_id AND r.received_at >= h.valid_from
