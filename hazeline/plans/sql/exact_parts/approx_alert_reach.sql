WITH dated AS (
    SELECT pollutant_id, CAST(created_at AS DATE) AS alert_date, user_id
    FROM alerts
    WHERE pollutant_id IS NOT NULL AND created_at IS NOT NULL AND user_id IS NOT NULL
)
SELECT pollutant_id, alert_date, count(*) AS alert_count, count(DISTINCT user_id) AS day_users, (
    SELECT count(DISTINCT user_id) FROM dated w
    WHERE w.pollutant_id = d.pollutant_id AND w.alert_date BETWEEN d.alert_date - 6 AND d.alert_date
) AS week_users
FROM dated d
GROUP BY pollutant_id, alert_date
