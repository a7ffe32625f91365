WITH {{pointers}},
targets (op, id_column) AS (
    VALUES ('delete_user', 'user_id'), ('delete_location', 'location_id'),
           ('delete_pollutant', 'pollutant_id'), ('delete_recommendation', 'rec_id'),
           ('delete_reading', 'reading_id')
),
judged AS (
    SELECT DISTINCT op, row_id,
           EXISTS (FROM parents WHERE column_name = id_column AND parent_id = row_id) AS is_found,
           (SELECT count(*) FROM pointers WHERE column_name = id_column AND parent_id = row_id)
               AS child_rows
    FROM change_feed JOIN targets USING (op)
    WHERE row_id IS NOT NULL
)
SELECT *, is_found AND child_rows > 0 AS is_blocked FROM judged
