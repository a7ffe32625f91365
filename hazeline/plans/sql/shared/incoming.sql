{{responses}},
sent_values AS (
    SELECT fetch_seq, position, fetched_at, location_id, pollutant_id, reading_time, reading_value
    FROM sent_components
    UNION ALL
    SELECT u.fetch_seq, 0, u.fetched_at, u.location_id, 'pol-aqi', u.reading_time, TRY_CAST(
        floor(TRY_CAST(coalesce(number, '0') AS DECIMAL(34, 17)) * 2.5 + 0.5) AS DECIMAL(10, 2)
    )
    FROM usable u
    LEFT JOIN sent_components c ON c.fetch_seq = u.fetch_seq AND component_key = 'pm2_5'
),
incoming AS (
    SELECT location_id, pollutant_id, reading_time,
           first(reading_value ORDER BY fetch_seq, position) AS first_value,
           last(reading_value ORDER BY fetch_seq, position) AS last_value,
           first(fetched_at ORDER BY fetch_seq) AS fetched_at
    FROM sent_values
    WHERE pollutant_id IS NOT NULL AND reading_value IS NOT NULL
    GROUP BY ALL
),
new_breaches AS (
    SELECT incoming.* FROM incoming
    JOIN pollutants USING (pollutant_id)
    ANTI JOIN readings USING (location_id, pollutant_id, reading_time)
    WHERE first_value > safe_threshold
)
