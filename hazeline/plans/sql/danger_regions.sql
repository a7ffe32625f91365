WITH RECURSIVE in_danger AS (
    SELECT location_id, radians(latitude) AS lat, radians(longitude) AS lon,
           max(reading_value) AS peak
    FROM readings JOIN locations USING (location_id)
    WHERE reading_value > 100 AND reading_time > TIMESTAMP '2025-03-31'
      AND abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
),
neighbours AS (
    SELECT a.location_id AS here, b.location_id AS there
    FROM in_danger a JOIN in_danger b ON 2 * 6371 * asin(least(1, sqrt(
        sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2
    ))) <= 25
),
reached (location_id, other) AS (
    SELECT location_id, location_id FROM in_danger
    UNION
    SELECT location_id, there FROM reached JOIN neighbours ON other = here
)
SELECT r.location_id, min(other) AS region_id, count(*) AS region_size, max(peak) AS region_peak
FROM reached r JOIN in_danger d ON d.location_id = r.other
GROUP BY r.location_id
