WITH {{incoming}},
counted AS (
    SELECT fetch_seq, count(reading_value) AS written
    FROM sent_values
    WHERE pollutant_id IS NOT NULL
    GROUP BY ALL
)
SELECT run_id, min(fetched_at) AS started_at, count(*) AS fetches,
       count(*) FILTER (outcome = 'ok') AS usable,
       CAST(coalesce(sum(written), 0) AS BIGINT) AS rows_written,
       count(*) FILTER (http_status = 401) = 0 AS success,
       if(success, rows_written, 0) AS reported_count
FROM responses LEFT JOIN counted USING (fetch_seq)
GROUP BY run_id
