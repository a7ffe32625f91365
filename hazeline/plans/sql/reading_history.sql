WITH aged AS (
    SELECT *, count(*) OVER (PARTITION BY location_id) AS total, row_number() OVER (
        PARTITION BY location_id
        ORDER BY reading_time DESC NULLS LAST, pollutant_id NULLS LAST, reading_id
    ) AS age
    FROM readings
    WHERE location_id IS NOT NULL
)
SELECT location_id, CAST(least(total, 24) - age + 1 AS INTEGER) AS point_no, reading_id,
       pollutant_id, reading_time, reading_value
FROM aged
WHERE age <= 24
