WITH {{ranked_alerts}}
SELECT user_id, feed_rank, alert_id, sensor_id, created_at, pollutant_id, rec_id, location_id,
       city_name, rec_name, description
FROM ranked_alerts
WHERE feed_rank <= 10
