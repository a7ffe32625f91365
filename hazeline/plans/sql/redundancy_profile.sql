WITH repeats (determinant, n) AS (
    SELECT 'user_id', count(user_id) FROM flat_records GROUP BY user_id
    UNION ALL SELECT 'location_id', count(location_id) FROM flat_records GROUP BY location_id
    UNION ALL SELECT 'pollutant_id', count(pollutant_id) FROM flat_records GROUP BY pollutant_id
    UNION ALL SELECT 'reading_id', count(reading_id) FROM flat_records GROUP BY reading_id
    UNION ALL SELECT 'alert_id', count(alert_id) FROM flat_records GROUP BY alert_id
    UNION ALL SELECT 'user_id+reading_id', count(user_id || reading_id) FROM flat_records
              GROUP BY user_id, reading_id
    UNION ALL SELECT unnest(['user_id', 'location_id', 'pollutant_id', 'reading_id', 'alert_id',
                             'user_id+reading_id']), 0
)
SELECT determinant, CAST(sum(n) AS BIGINT) AS row_count, count(*) FILTER (n > 0) AS distinct_values,
       count(*) FILTER (n = 1) AS singletons, max(n) AS max_repeats,
       distinct_values = (SELECT count(*) FROM flat_records) AS is_key
FROM repeats
GROUP BY determinant
