cities AS (
    SELECT location_id,
           min(city_name) OVER (PARTITION BY lower(strip_accents(city_name))) AS city_name
    FROM locations
)
