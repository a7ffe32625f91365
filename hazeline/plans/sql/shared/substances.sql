substances AS (
    SELECT pollutant_id, min(pollutant_name) OVER (
        PARTITION BY translate(lower(strip_accents(pollutant_name)), '₀₁₂₃₄₅₆₇₈₉', '0123456789')
    ) AS pollutant_name
    FROM pollutants
)
