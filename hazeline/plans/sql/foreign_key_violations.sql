WITH {{pointers}}
SELECT child_table, column_name, child_id, parent_id AS missing_id
FROM pointers ANTI JOIN parents USING (column_name, parent_id)
WHERE parent_id IS NOT NULL
