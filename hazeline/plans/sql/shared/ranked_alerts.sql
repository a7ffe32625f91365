ranked_alerts AS (
    SELECT a.*, city_name, rec_name, description, CAST(row_number() OVER (
        PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, alert_id
    ) AS INTEGER) AS feed_rank
    FROM alerts a
    JOIN locations USING (location_id)
    JOIN recommendations USING (rec_id)
    WHERE user_id IS NOT NULL
)
