SELECT * FROM alerts
WHERE NOT EXISTS (
    SELECT 1 FROM change_feed WHERE is_committed AND op = 'delete_alert' AND row_id = alert_id
) AND NOT EXISTS (SELECT 1 FROM change_feed WHERE is_committed AND op = 'clear_alerts')
