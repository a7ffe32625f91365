short_names AS (
    SELECT pollutant_id,
           regexp_replace(regexp_replace(lower(pollutant_name), '\.', ''), '₂', '2') AS name
    FROM pollutants
),
dashboard_keys AS (
    SELECT pollutant_id,
           CASE name WHEN 'carbon monoxide' THEN 'co' WHEN 'nitrogen dioxide' THEN 'no2'
                     WHEN 'sulfur dioxide' THEN 'so2' WHEN 'ozone' THEN 'o3' ELSE name
           END AS pollutant_key
    FROM short_names
),
cuts (pollutant_key, low, high) AS (
    VALUES ('aqi', 50, 100), ('pm25', 12, 35), ('pm10', 54, 154), ('no2', 53, 100),
           ('so2', 35, 75), ('co', 4.4, 9.4), ('o3', 54, 70)
)
