WITH RECURSIVE effective AS (
    SELECT DISTINCT change_seq, op, row_id, account, omitted
    FROM change_feed
    WHERE is_committed AND row_id IS NOT NULL AND (
        op = 'set_rate'
        OR op = 'upsert_user' AND account.user_name IS NOT NULL AND account.email IS NOT NULL
        OR op = 'delete_user' AND row_id NOT IN (
            SELECT user_id FROM subscriptions
            UNION SELECT user_id FROM alerts WHERE user_id IS NOT NULL
        )
    )
),
steps AS (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY change_seq) AS step FROM effective
),
stored AS (
    SELECT user_id, struct_pack(user_name, full_name, email, update_rate) AS original
    FROM app_users
),
replay (user_id, step, original, state) AS (
    SELECT user_id, 0, original, original
    FROM stored FULL JOIN (SELECT DISTINCT row_id AS user_id FROM steps) USING (user_id)
    UNION ALL
    SELECT user_id, s.step, original, CASE
        WHEN op = 'upsert_user' THEN struct_update(account, update_rate :=
            if(list_contains(omitted, 'update_rate'), 60, account.update_rate))
        WHEN op = 'set_rate' AND state IS NOT NULL
            THEN struct_update(state, update_rate := account.update_rate)
    END
    FROM replay r JOIN steps s ON s.row_id = r.user_id AND s.step = r.step + 1
),
ended AS (SELECT * FROM replay QUALIFY step = max(step) OVER (PARTITION BY user_id))
SELECT user_id, state.user_name, state.full_name, state.email, state.update_rate,
       CASE WHEN original IS NULL THEN 'inserted'
            WHEN state IS DISTINCT FROM original THEN 'updated' ELSE 'kept' END AS action
FROM ended
WHERE state IS NOT NULL
