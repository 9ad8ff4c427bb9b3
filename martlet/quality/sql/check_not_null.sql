-- uses: checked_cells, declared_checks
SELECT table_name, column_name, row_ref
FROM checked_cells
NATURAL JOIN declared_checks
WHERE check_name = 'not_null' AND value IS NULL
