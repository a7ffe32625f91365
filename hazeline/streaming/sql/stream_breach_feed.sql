WITH {{first_versions}},
{{advice}},
entries AS (
    SELECT user_id, 'stored' AS origin, alert_id AS source_id, created_at, location_id,
           pollutant_id, rec_id
    FROM alerts
    WHERE user_id IS NOT NULL
    UNION ALL
    SELECT user_id, 'raised', reading_id, received_at, location_id, pollutant_id, rec_id
    FROM first_versions
    JOIN pollutants USING (pollutant_id)
    JOIN subscriptions USING (location_id)
    JOIN advice USING (pollutant_id)
    WHERE reading_value > safe_threshold
)
SELECT user_id, CAST(row_number() OVER (
           PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, source_id, origin
       ) AS INTEGER) AS feed_rank,
       origin, source_id, created_at, location_id, entries.pollutant_id, rec_id, city_name, rec_name
FROM entries JOIN locations USING (location_id) JOIN recommendations USING (rec_id)
QUALIFY feed_rank <= 10
