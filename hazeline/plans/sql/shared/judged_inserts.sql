inserts AS (
    SELECT DISTINCT * FROM change_feed
    WHERE is_committed AND op IN ('insert_reading', 'insert_alert')
),
new_readings AS (
    SELECT change_seq, batch_id, changed_at, row_id, reading.location_id, reading.pollutant_id,
           if(list_contains(omitted, 'reading_time'), changed_at, reading.reading_time) AS time,
           {{submitted_level}} AS level
    FROM inserts WHERE op = 'insert_reading'
),
new_alerts AS (
    SELECT change_seq, batch_id, row_id, alert.sensor_id, alert.user_id, alert.rec_id,
           alert.location_id, alert.pollutant_id,
           if(list_contains(omitted, 'created_at'), changed_at, alert.created_at) AS time
    FROM inserts WHERE op = 'insert_alert'
),
own_faults AS (
    SELECT batch_id, row_id, location_id, pollutant_id,
           level IS NULL OR level < 0
           OR row_id IN (SELECT reading_id FROM readings)
           OR count(*) OVER (PARTITION BY row_id) > 1
           OR EXISTS (SELECT 1 FROM readings o WHERE o.location_id = n.location_id
                      AND o.pollutant_id = n.pollutant_id AND o.reading_time = n.time)
           OR EXISTS (SELECT 1 FROM new_readings o WHERE o.location_id = n.location_id
                      AND o.pollutant_id = n.pollutant_id AND o.time = n.time
                      AND o.change_seq <> n.change_seq) AS is_faulty
    FROM new_readings n
    UNION ALL
    SELECT batch_id, row_id, location_id, pollutant_id,
           length(sensor_id) > 100
           OR row_id IN (SELECT alert_id FROM alerts)
           OR count(*) OVER (PARTITION BY row_id) > 1
           OR user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users)
           OR rec_id IS NOT NULL AND rec_id NOT IN (SELECT rec_id FROM recommendations)
    FROM new_alerts
),
judged_inserts AS (
    SELECT batch_id, (
        is_faulty OR row_id IS NULL OR length(row_id) > 36
        OR location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations)
        OR pollutant_id IS NOT NULL AND pollutant_id NOT IN (SELECT pollutant_id FROM pollutants)
    ) IS TRUE AS is_bad
    FROM own_faults
)
