final_versions AS (
    SELECT * FROM readings JOIN pollutants USING (pollutant_id)
    WHERE location_id IS NOT NULL AND reading_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id, pollutant_id, reading_time
        ORDER BY received_at DESC, reading_id DESC
    ) = 1
)
