WITH due AS (
    SELECT * FROM limit_history h
    WHERE valid_from <= TIMESTAMP '2025-04-01' AND NOT EXISTS (
        SELECT 1 FROM limit_history later
        WHERE later.pollutant_id = h.pollutant_id AND later.valid_from <= TIMESTAMP '2025-04-01'
          AND (later.valid_from, later.change_id) > (h.valid_from, h.change_id)
    )
)
SELECT pollutant_id, pollutant_name, unit, p.safe_threshold AS old_threshold,
       if(change_id IS NULL, p.safe_threshold, due.safe_threshold) AS new_threshold,
       change_id, valid_from, new_threshold IS DISTINCT FROM old_threshold AS was_changed
FROM pollutants p LEFT JOIN due USING (pollutant_id)
