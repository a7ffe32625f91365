WITH {{incoming}},
{{advice}},
identified AS (
    SELECT *, md5(concat_ws(':', 'reading', strlen(location_id), strlen(pollutant_id), 19,
                            location_id, pollutant_id, reading_time)) AS reading_id
    FROM new_breaches
)
SELECT {{alert_id}} AS alert_id, user_id, location_id, pollutant_id, reading_time,
       first_value AS reading_value, rec_id, fetched_at AS created_at
FROM identified JOIN subscriptions USING (location_id) LEFT JOIN advice USING (pollutant_id)
