{{responses}},
counted_responses AS (
    SELECT *, CASE WHEN outcome = 'ok' THEN 1 + (
        SELECT count(reading_value) FROM sent_components c
        WHERE c.fetch_seq = r.fetch_seq AND pollutant_id IS NOT NULL
    ) ELSE 0 END AS written
    FROM responses r
)
