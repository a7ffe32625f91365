WITH {{day_pairs}}
SELECT location_id, next_day AS warning_date, next_breached AS did_breach
FROM day_pairs
WHERE NOT breached
