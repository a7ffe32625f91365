p AS (SELECT pollutant_id FROM pollutants UNION SELECT 'pol-aqi'),
u AS (
    SELECT user_id FROM app_users
    QUALIFY user_id = min(user_id) OVER (PARTITION BY lower(strip_accents(user_name)))
        AND user_id = min(user_id) OVER (PARTITION BY lower(strip_accents(email)))
),
l AS (SELECT location_id FROM locations),
c AS (SELECT rec_id FROM recommendations WHERE pollutant_id IS NULL OR pollutant_id IN (FROM p)),
s AS (SELECT * FROM subscriptions WHERE user_id IN (FROM u) AND location_id IN (FROM l)),
{{first_versions}},
r AS (
    SELECT * FROM first_versions
    WHERE (pollutant_id IS NULL OR pollutant_id IN (FROM p))
      AND (location_id IS NULL OR location_id IN (FROM l))
),
a AS (
    SELECT * FROM alerts
    WHERE (pollutant_id IS NULL OR pollutant_id IN (FROM p))
      AND (location_id IS NULL OR location_id IN (FROM l))
      AND (user_id IS NULL OR user_id IN (FROM u))
      AND (rec_id IS NULL OR rec_id IN (FROM c))
)
