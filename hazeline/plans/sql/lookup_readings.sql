SELECT DISTINCT row_id AS reading_id, r.reading_id IS NOT NULL AS is_found, reading_time,
       reading_value, location_id, pollutant_id
FROM change_feed LEFT JOIN readings r ON r.reading_id = row_id
WHERE op IN ('insert_reading', 'delete_reading') AND row_id IS NOT NULL
