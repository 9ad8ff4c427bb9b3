-- uses: checked_cells, declared_checks
SELECT child.table_name, child.column_name, parent_table, child.value AS missing_value, row_key
FROM (FROM checked_cells NATURAL JOIN declared_checks) AS child
ANTI JOIN checked_cells AS parent
    ON parent.table_name = child.parent_table
    AND parent.column_name = child.column_name
    AND parent.value = child.value
WHERE check_name = 'relationships' AND child.value IS NOT NULL
