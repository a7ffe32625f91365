WITH {{loaded_tables}},
counts (table_name, rows_read, rows_stored) AS (
    VALUES ('pollutants', (SELECT count(*) FROM pollutants), (SELECT count(*) FROM p)),
           ('locations', (SELECT count(*) FROM locations), (SELECT count(*) FROM l)),
           ('app_users', (SELECT count(*) FROM app_users), (SELECT count(*) FROM u)),
           ('recommendations', (SELECT count(*) FROM recommendations), (SELECT count(*) FROM c)),
           ('subscriptions', (SELECT count(*) FROM subscriptions), (SELECT count(*) FROM s)),
           ('readings', (SELECT count(*) FROM readings), (SELECT count(*) FROM r)),
           ('alerts', (SELECT count(*) FROM alerts), (SELECT count(*) FROM a))
)
SELECT table_name, rows_read, greatest(rows_read - rows_stored, 0) AS rows_rejected, rows_stored
FROM counts
