limit_starts AS (
    SELECT pollutant_id, safe_threshold, valid_from FROM limit_history
    WHERE valid_from IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY pollutant_id, valid_from)
)
