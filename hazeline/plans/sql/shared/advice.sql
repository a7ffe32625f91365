advice AS (SELECT pollutant_id, min(rec_id) AS rec_id FROM recommendations GROUP BY ALL)
