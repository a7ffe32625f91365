WITH {{incoming}},
rejects AS (
    SELECT fetch_seq, NULL AS component_key, NULL AS pollutant_id, CASE
        WHEN outcome != 'error' THEN outcome
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN location_id NOT IN (SELECT location_id FROM locations) THEN 'unknown_location'
        WHEN body IS NULL THEN 'bad_body'
        ELSE 'bad_entry'
    END AS reason
    FROM responses
    WHERE outcome != 'ok'
    UNION ALL
    SELECT fetch_seq, component_key, pollutant_id, if(number IS NULL, 'not_numeric', 'out_of_range')
    FROM sent_components
    WHERE pollutant_id IS NOT NULL AND reading_value IS NULL
    UNION ALL
    SELECT fetch_seq, NULL, pollutant_id, 'out_of_range'
    FROM sent_values
    WHERE position = 0 AND reading_value IS NULL
)
SELECT fetch_seq, run_id, fetched_at, location_id, http_status, component_key, pollutant_id, reason
FROM rejects JOIN responses USING (fetch_seq)
