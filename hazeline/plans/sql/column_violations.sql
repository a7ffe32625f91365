WITH fields AS (
    SELECT change_seq, op, {{submitted_level}} AS level, unnest(map_entries(CASE
        WHEN op IN ('insert_reading', 'upsert_reading') THEN MAP {
            'row_id': row_id, 'reading_value': reading.reading_value,
            'location_id': reading.location_id, 'pollutant_id': reading.pollutant_id}
        WHEN op = 'insert_alert' THEN MAP {
            'row_id': row_id, 'sensor_id': alert.sensor_id, 'pollutant_id': alert.pollutant_id,
            'user_id': alert.user_id, 'rec_id': alert.rec_id, 'location_id': alert.location_id}
        WHEN op = 'upsert_user' THEN MAP {
            'row_id': row_id, 'user_name': account.user_name, 'full_name': account.full_name,
            'email': account.email}
    END)) AS field
    FROM change_feed
),
judged AS (
    SELECT change_seq, op, field.key AS column_name, CASE
        WHEN field.value IS NULL THEN
            if(field.key IN ('row_id', 'reading_value', 'user_name', 'email'), 'required', NULL)
        WHEN field.key = 'reading_value' THEN CASE
            WHEN NOT regexp_full_match(field.value, '-?[0-9]+(\.[0-9]+)?') THEN 'not_numeric'
            WHEN level IS NULL THEN 'out_of_range' END
        WHEN length(field.value)
            > if(field.key IN ('sensor_id', 'user_name', 'full_name', 'email'), 100, 36)
            THEN 'too_long'
    END AS rule_name
    FROM fields
)
SELECT DISTINCT * FROM judged WHERE rule_name IS NOT NULL
