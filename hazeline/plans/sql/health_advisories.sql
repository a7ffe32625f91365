WITH {{latest_pm25}},
stored AS (
    SELECT location_id, last(reading_value ORDER BY reading_time, received_at, reading_id) AS level
    FROM readings JOIN pollutants USING (pollutant_id)
    WHERE lower(pollutant_name) = 'aqi' AND reading_time IS NOT NULL
    GROUP BY ALL
),
graded AS (
    SELECT location_id, unnest([1, 2]) AS advice_no, coalesce(level, aqi, 0) AS shown,
           CASE WHEN shown <= 50 THEN 1 WHEN shown <= 100 THEN 2 ELSE 3 END AS grade
    FROM locations LEFT JOIN stored USING (location_id) LEFT JOIN latest_pm25 USING (location_id)
)
SELECT location_id, advice_no, ['Optimal', 'Moderate', 'Fair'][grade] AS band,
       ['Air quality is satisfactory.', 'Air quality is acceptable.',
        'Health alert: Risk is increased.'][grade] AS summary,
       if(grade = 1, ['Outdoor Activities', 'General Advice'],
          ['Health Alert', 'Advice'])[advice_no] AS advice_label,
       if(grade = 1,
          ['Perfect for all outdoor exercise.', 'No special health precautions required.'],
          ['Stay indoors if sensitive.', 'Avoid exertion outdoors.'])[advice_no] AS advice
FROM graded
