WITH applied AS (SELECT change_seq, op, row_id FROM change_feed WHERE is_committed),
births AS (
    SELECT alert_id, NULL AS born FROM alerts
    UNION
    SELECT row_id, change_seq FROM applied WHERE op = 'insert_alert' AND row_id IS NOT NULL
),
survivors AS (
    SELECT DISTINCT alert_id FROM births
    WHERE NOT EXISTS (SELECT 1 FROM applied WHERE op = 'delete_alert' AND row_id = alert_id
                      AND coalesce(change_seq > born, true))
      AND NOT EXISTS (SELECT 1 FROM applied WHERE op = 'clear_alerts'
                      AND coalesce(change_seq > born, true))
)
SELECT count(a.alert_id) AS alerts_before, count(*) - count(a.alert_id) AS alerts_added,
       count(*) - count(s.alert_id) AS alerts_removed, count(s.alert_id) AS alerts_after
FROM alerts a FULL JOIN survivors s ON s.alert_id = a.alert_id
