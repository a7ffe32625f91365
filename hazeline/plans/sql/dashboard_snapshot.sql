WITH {{dashboard_keys}},
latest AS (
    SELECT location_id, pollutant_key,
           last(reading_value ORDER BY reading_time, received_at, reading_id) AS level
    FROM readings JOIN dashboard_keys USING (pollutant_id)
    WHERE reading_time IS NOT NULL
    GROUP BY ALL
),
wide AS (
    SELECT location_id,
           coalesce(max(level) FILTER (pollutant_key = 'pm25'), 0.00) AS pm25,
           coalesce(max(level) FILTER (pollutant_key = 'pm10'), 0.00) AS pm10,
           coalesce(max(level) FILTER (pollutant_key = 'no2'), 0.00) AS no2,
           coalesce(max(level) FILTER (pollutant_key = 'so2'), 0.00) AS so2,
           coalesce(max(level) FILTER (pollutant_key = 'co'), 0.00) AS co,
           coalesce(max(level) FILTER (pollutant_key = 'o3'), 0.00) AS o3,
           CAST(coalesce(max(level) FILTER (pollutant_key = 'aqi'), floor(pm25 * 2.5 + 0.5))
                AS DECIMAL(12, 2)) AS aqi,
           count(level) > 0 AS has_data
    FROM locations LEFT JOIN latest USING (location_id)
    GROUP BY location_id
)
SELECT location_id, aqi, pm25, pm10, no2, so2, co, o3,
       if(aqi > 100, 'Fair', if(aqi > 50, 'Moderate', 'Optimal')) AS aqi_band,
       if(pm25 > 35, 'Fair', if(pm25 > 12, 'Moderate', 'Optimal')) AS pm25_band,
       if(pm10 > 154, 'Fair', if(pm10 > 54, 'Moderate', 'Optimal')) AS pm10_band,
       if(no2 > 100, 'Fair', if(no2 > 53, 'Moderate', 'Optimal')) AS no2_band,
       if(so2 > 75, 'Fair', if(so2 > 35, 'Moderate', 'Optimal')) AS so2_band,
       if(co > 9.4, 'Fair', if(co > 4.4, 'Moderate', 'Optimal')) AS co_band,
       if(o3 > 70, 'Fair', if(o3 > 54, 'Moderate', 'Optimal')) AS o3_band,
       has_data
FROM wide
