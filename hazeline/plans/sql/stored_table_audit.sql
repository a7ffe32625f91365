WITH cells AS (
    SELECT 'pollutants' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR, count(pollutant_id) OVER (PARTITION BY pollutant_id) AS holders
          FROM pollutants)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE holders)))
    UNION ALL SELECT 'locations', *
    FROM (SELECT COLUMNS(*)::VARCHAR, count(location_id) OVER (PARTITION BY location_id) AS holders
          FROM locations)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE holders)))
    UNION ALL SELECT 'app_users', *
    FROM (SELECT COLUMNS(*)::VARCHAR, count(user_id) OVER (PARTITION BY user_id) AS holders
          FROM app_users)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE holders)))
    UNION ALL SELECT 'recommendations', *
    FROM (SELECT COLUMNS(*)::VARCHAR, count(rec_id) OVER (PARTITION BY rec_id) AS holders
          FROM recommendations)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE holders)))
    UNION ALL SELECT 'subscriptions', *
    FROM (SELECT COLUMNS(*)::VARCHAR,
                 count(user_id || location_id) OVER (PARTITION BY user_id, location_id) AS holders
          FROM subscriptions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE holders)))
    UNION ALL SELECT 'readings', *
    FROM (SELECT COLUMNS(*)::VARCHAR, count(reading_id) OVER (PARTITION BY reading_id) AS holders
          FROM readings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE holders)))
    UNION ALL SELECT 'alerts', *
    FROM (SELECT COLUMNS(*)::VARCHAR, count(alert_id) OVER (PARTITION BY alert_id) AS holders
          FROM alerts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE holders)))
),
rules AS (
    SELECT table_name, column_name,
           ordinal_position <= if(table_name = 'subscriptions', 2, 1) AS in_key,
           in_key OR column_name IN ('pollutant_name', 'rec_name', 'city_name', 'state_name',
               'latitude', 'longitude', 'user_name', 'email', 'reading_value') AS required,
           CASE WHEN data_type != 'VARCHAR' THEN NULL
                WHEN column_name IN ('sensor_id', 'email') OR column_name LIKE '%name' THEN 100
                WHEN column_name = 'unit' THEN 20
                WHEN column_name = 'category' THEN 50
                WHEN column_name = 'description' THEN 65535
                ELSE 36 END AS longest
    FROM information_schema.columns
    WHERE table_name IN ('pollutants', 'locations', 'app_users', 'recommendations',
                         'subscriptions', 'readings', 'alerts')
),
measured AS (
    SELECT *, CASE WHEN column_name = 'description' THEN strlen(cell)
                   WHEN longest IS NOT NULL THEN length(cell) END AS size
    FROM rules LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name, count(holders) AS row_count,
       count(holders) - count(cell) AS null_count,
       count(*) FILTER (in_key AND holders > 1) AS duplicate_keys,
       count(holders) FILTER (required AND cell IS NULL) AS missing_required,
       CAST(max(size) AS INTEGER) AS max_length, count(*) FILTER (size > longest) AS too_long
FROM measured
GROUP BY table_name, column_name
