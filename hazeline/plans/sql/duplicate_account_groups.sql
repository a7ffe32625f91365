WITH RECURSIVE handles AS (
    SELECT user_id, unnest(['name', 'email']) AS kind,
           lower(strip_accents(unnest([user_name, email]))) AS handle
    FROM app_users
),
links AS (
    SELECT a.user_id AS here, b.user_id AS there FROM handles a JOIN handles b USING (kind, handle)
),
reached (user_id, other) AS (
    SELECT user_id, user_id FROM app_users
    UNION
    SELECT user_id, there FROM reached JOIN links ON other = here
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id
