WITH heard AS (
    SELECT DISTINCT location_id, reading_time
    FROM readings SEMI JOIN locations USING (location_id)
    WHERE reading_time <= TIMESTAMP '2025-04-01'
),
silences AS (
    SELECT location_id, reading_time AS gap_start,
           lead(reading_time) OVER (PARTITION BY location_id ORDER BY reading_time) AS next_time,
           coalesce(next_time, TIMESTAMP '2025-04-01') AS gap_end
    FROM heard
)
SELECT location_id, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       if(next_time IS NULL, 'stale', 'outage') AS kind
FROM silences
WHERE gap_end > gap_start + INTERVAL 24 HOUR
UNION ALL
SELECT location_id, NULL, NULL, NULL, 'never' FROM locations ANTI JOIN heard USING (location_id)
