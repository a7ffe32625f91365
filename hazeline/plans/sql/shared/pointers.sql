pointers (child_table, column_name, child_id, parent_id) AS (
    SELECT 'subscriptions', 'user_id', location_id, user_id FROM subscriptions
    UNION ALL SELECT 'subscriptions', 'location_id', user_id, location_id FROM subscriptions
    UNION ALL SELECT 'readings', 'location_id', reading_id, location_id FROM readings
    UNION ALL SELECT 'readings', 'pollutant_id', reading_id, pollutant_id FROM readings
    UNION ALL SELECT 'recommendations', 'pollutant_id', rec_id, pollutant_id FROM recommendations
    UNION ALL SELECT 'alerts', 'pollutant_id', alert_id, pollutant_id FROM alerts
    UNION ALL SELECT 'alerts', 'user_id', alert_id, user_id FROM alerts
    UNION ALL SELECT 'alerts', 'rec_id', alert_id, rec_id FROM alerts
    UNION ALL SELECT 'alerts', 'location_id', alert_id, location_id FROM alerts
),
parents (column_name, parent_id) AS (
    SELECT 'user_id', user_id FROM app_users
    UNION ALL SELECT 'location_id', location_id FROM locations
    UNION ALL SELECT 'pollutant_id', pollutant_id FROM pollutants
    UNION ALL SELECT 'rec_id', rec_id FROM recommendations
    UNION ALL SELECT 'reading_id', reading_id FROM readings
)
