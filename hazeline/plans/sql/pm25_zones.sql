WITH {{cities}},
findings AS (
    SELECT city_name, unnest([
        if(max(reading_value) FILTER (lower(pollutant_name) = 'pm2.5') > 100,
           'DANGER LEVEL HIGH', NULL),
        if(max(reading_time) > TIMESTAMP '2025-03-31', 'RECENTLY CHECKED', NULL)
    ]) AS status
    FROM readings JOIN cities USING (location_id) LEFT JOIN pollutants USING (pollutant_id)
    GROUP BY city_name
)
SELECT *, row_number() OVER (ORDER BY city_name, status) AS line_no
FROM findings
WHERE status IS NOT NULL
