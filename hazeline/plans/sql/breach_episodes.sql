WITH {{final_versions}},
numbered AS (
    SELECT *, count(*) FILTER (reading_value <= safe_threshold) OVER series AS safe_so_far,
           lead(reading_time) OVER series AS next_time
    FROM final_versions
    WINDOW series AS (PARTITION BY location_id, pollutant_id ORDER BY reading_time)
),
episodes AS (
    SELECT location_id, pollutant_id, min(reading_time) AS started_at,
           max(reading_time) AS last_breach_at, last(next_time ORDER BY reading_time) AS cleared_at,
           count(*) AS breach_count, max(reading_value) AS peak_value
    FROM numbered
    WHERE reading_value > safe_threshold
    GROUP BY location_id, pollutant_id, safe_so_far
)
SELECT *, breach_count * (
    SELECT count(*) FROM subscriptions s WHERE s.location_id = e.location_id
) AS alert_count
FROM episodes e
