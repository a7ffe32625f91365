WITH {{judged_inserts}}
SELECT batch_id, count(*) AS row_count, count(*) FILTER (is_bad) AS bad_rows,
       bad_rows = 0 AS is_accepted
FROM judged_inserts
GROUP BY batch_id
