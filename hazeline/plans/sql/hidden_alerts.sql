WITH {{ranked_alerts}}
SELECT a.pollutant_id,
       CASE WHEN a.user_id IS NULL THEN 'no_user' WHEN l.location_id IS NULL THEN 'no_location'
            WHEN feed_rank IS NULL THEN 'no_recommendation'
            WHEN feed_rank <= 10 THEN 'shown' ELSE 'too_old' END AS fate,
       count(*) AS alert_count, count(DISTINCT a.user_id) AS user_count
FROM alerts a
LEFT JOIN locations l ON l.location_id = a.location_id
LEFT JOIN ranked_alerts USING (alert_id)
GROUP BY ALL
