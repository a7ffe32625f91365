CASE WHEN regexp_full_match(reading.reading_value, '-?[0-9]+(\.[0-9]+)?')
     THEN TRY_CAST(TRY_CAST(reading.reading_value AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) END
