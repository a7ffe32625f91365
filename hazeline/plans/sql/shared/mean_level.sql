CAST(CAST(sign(sum(reading_value)) * (
    (CAST(abs(sum(reading_value)) * 100 AS HUGEINT) * 20000 + count(*)) // (2 * count(*))
) AS DECIMAL(20, 0)) * 0.000001 AS DECIMAL(14, 6))
