plausible_readings AS (
    SELECT *, upper(pollutant_name) AS substance
    FROM readings JOIN pollutants USING (pollutant_id)
    WHERE reading_value BETWEEN 0 AND 1000 AND location_id IS NOT NULL
)
