WITH original (table_name, id, one, other) AS (
    SELECT 'subscriptions', user_id, [location_id], [CAST(subscribed_at AS VARCHAR)]
    FROM subscriptions
    UNION
    SELECT 'alerts', alert_id, [user_id, location_id], [pollutant_id, rec_id] FROM alerts
),
rejoined AS (
    SELECT table_name, id, one, other
    FROM (SELECT DISTINCT table_name, id, one FROM original)
    JOIN (SELECT DISTINCT table_name, id, other FROM original) USING (table_name, id)
),
spurious AS (FROM rejoined EXCEPT FROM original)
SELECT name AS table_name,
       (SELECT count(*) FROM original WHERE table_name = name) AS original_rows,
       (SELECT count(*) FROM rejoined WHERE table_name = name) AS rejoined_rows,
       (SELECT count(*) FROM spurious WHERE table_name = name) AS spurious_rows,
       (SELECT count(DISTINCT id) FROM spurious WHERE table_name = name) AS offending_ids,
       name NOT IN (SELECT table_name FROM spurious) AS is_lossless
FROM (VALUES ('subscriptions'), ('alerts')) checked (name)
