WITH {{responses}},
{{latest_pm25}},
asked AS (
    SELECT location_id, count(*) AS fetches
    FROM responses SEMI JOIN locations USING (location_id)
    WHERE run_kind = 'manual'
    GROUP BY ALL
),
fetched AS (
    SELECT location_id, reading_time, CAST(floor(reading_value * 2.5 + 0.5) AS BIGINT) AS new_aqi
    FROM sent_components JOIN pollutants USING (pollutant_id)
    WHERE run_kind = 'manual' AND lower(pollutant_name) = 'pm2.5' AND reading_value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id ORDER BY reading_time DESC, fetch_seq DESC, position DESC
    ) = 1
)
SELECT location_id, fetches, coalesce(aqi, 0) AS aqi_before,
       CASE WHEN pm25_time > reading_time THEN aqi ELSE coalesce(new_aqi, aqi, 0) END AS aqi_after
FROM asked LEFT JOIN latest_pm25 USING (location_id) LEFT JOIN fetched USING (location_id)
