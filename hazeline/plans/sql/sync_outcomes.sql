WITH {{counted_responses}}
SELECT location_id, outcome, count(*) AS fetches, CAST(sum(written) AS BIGINT) AS rows_written
FROM counted_responses
GROUP BY ALL
