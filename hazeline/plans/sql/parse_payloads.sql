WITH {{responses}}
SELECT fetch_seq, r.location_id, r.outcome, reading_time,
       CAST(len(json_keys(components)) AS INTEGER) AS component_count
FROM responses r LEFT JOIN usable USING (fetch_seq)
