WITH peaks AS (
    SELECT pollutant_id, pollutant_name, safe_threshold AS safe_limit, (
        SELECT max(reading_value) FROM readings r WHERE r.pollutant_id = p.pollutant_id
    ) AS max_recorded
    FROM pollutants p
)
SELECT *, if(max_recorded > safe_limit, 'EXCEEDED', 'WITHIN LIMIT') AS status FROM peaks
