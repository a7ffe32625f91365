{{plausible_readings}},
days AS (
    SELECT location_id, CAST(reading_time AS DATE) AS day, avg(reading_value) AS mean,
           bool_or(reading_value > safe_threshold) IS TRUE AS breached
    FROM plausible_readings
    WHERE substance = 'PM2.5'
    GROUP BY 1, 2
),
day_pairs AS (
    SELECT a.*, a.day + 1 AS next_day, b.mean AS next_mean, b.breached AS next_breached
    FROM days a LEFT JOIN days b ON a.location_id = b.location_id AND b.day = a.day + 1
    WHERE a.day BETWEEN '2025-03-24' AND '2025-03-31'
)
