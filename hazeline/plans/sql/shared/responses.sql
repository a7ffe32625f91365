bodies AS (
    SELECT DISTINCT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS body FROM payloads
),
responses AS (
    SELECT *, CASE
        WHEN http_status = 401 THEN 'auth_error'
        WHEN http_status IS DISTINCT FROM 200 OR body IS NULL
          OR location_id NOT IN (SELECT location_id FROM locations) THEN 'error'
        WHEN coalesce(json_array_length(body, '$.list'), 0) = 0 THEN 'no_data'
        WHEN json_type(body, '$.list[0].dt') IN ('BIGINT', 'UBIGINT')
         AND json_type(body, '$.list[0].components') = 'OBJECT' THEN 'ok'
        ELSE 'error'
    END AS outcome
    FROM bodies
),
usable AS (
    SELECT * EXCLUDE (body), body -> '$.list[0].components' AS components,
           make_timestamp(CAST(body ->> '$.list[0].dt' AS BIGINT) * 1000000) AS reading_time
    FROM responses
    WHERE outcome = 'ok'
),
members AS (
    SELECT * EXCLUDE (components),
           unnest(range(1, len(json_keys(components)) + 1)) AS position,
           unnest(json_keys(components)) AS component_key,
           unnest(json_extract_string(components, '$.*')) AS raw_value
    FROM usable
),
sent_components AS (
    SELECT *,
           CASE WHEN regexp_full_match(raw_value, '-?\d+(\.\d+)?([eE][-+]?\d+)?') THEN raw_value
           END AS number,
           TRY_CAST(TRY_CAST(number AS DECIMAL(38, 18)) AS DECIMAL(10, 2)) AS reading_value,
           (SELECT max(pollutant_id) FROM pollutants
            WHERE regexp_replace(lower(pollutant_name), '\.', '')
                = regexp_replace(component_key, '_', '')) AS pollutant_id
    FROM members
)
