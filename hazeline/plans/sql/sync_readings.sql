WITH {{incoming}}
SELECT reading_id AS stored_id, location_id, pollutant_id, reading_time,
       coalesce(last_value, reading_value) AS reading_value,
       CASE WHEN reading_id IS NULL THEN 'inserted' WHEN last_value IS NULL THEN 'kept'
            ELSE 'updated' END AS action
FROM readings FULL JOIN incoming USING (location_id, pollutant_id, reading_time)
