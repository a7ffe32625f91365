WITH last_change AS (
    SELECT row_id, account.update_rate AS rate
    FROM change_feed
    WHERE is_committed AND op = 'set_rate'
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY change_seq DESC) = 1
)
SELECT user_id, update_rate AS old_rate, if(row_id IS NULL, update_rate, rate) AS new_rate,
       row_id IS NOT NULL AS was_matched, new_rate IS DISTINCT FROM old_rate AS was_changed
FROM app_users LEFT JOIN last_change ON row_id = user_id
