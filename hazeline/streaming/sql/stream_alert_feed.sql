WITH {{ranked_alerts}}
SELECT user_id, feed_rank, alert_id, created_at, pollutant_id, city_name, rec_name, description
FROM ranked_alerts
WHERE feed_rank <= 10
