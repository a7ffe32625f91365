WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, CAST(COLUMNS(*) AS VARCHAR) FROM flat_records
),
cells AS (
    FROM numbered UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (row_no))))
),
combinations AS (
    SELECT a.name AS determinant, b.name AS dependent, a.cell, count(*) AS n
    FROM cells a JOIN cells b USING (row_no)
    WHERE a.cell IS NOT NULL
    GROUP BY a.name, b.name, a.cell, b.cell
),
per_value AS (
    SELECT determinant, dependent, sum(n) AS total, max(n) AS commonest, count(*) AS variants
    FROM combinations
    GROUP BY determinant, dependent, cell
),
names AS (SELECT column_name FROM (DESCRIBE flat_records)),
pairs (determinant, dependent) AS (FROM names a JOIN names b ON a.column_name <> b.column_name)
SELECT determinant, dependent, CAST(coalesce(sum(total), 0) AS BIGINT) AS row_count,
       count(*) FILTER (variants > 1) AS conflicting_values,
       CAST(coalesce(sum(total - commonest), 0) AS BIGINT) AS rows_to_remove,
       rows_to_remove = 0 AS is_exact
FROM pairs LEFT JOIN per_value USING (determinant, dependent)
GROUP BY determinant, dependent
