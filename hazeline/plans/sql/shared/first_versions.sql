first_versions AS (
    SELECT * FROM readings r
    WHERE NOT EXISTS (
        SELECT 1 FROM readings e
        WHERE e.location_id = r.location_id AND e.pollutant_id = r.pollutant_id
          AND e.reading_time = r.reading_time
          AND (e.received_at, e.reading_id) < (r.received_at, r.reading_id)
    )
)
