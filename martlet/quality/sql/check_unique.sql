-- uses: checked_cells, declared_checks
SELECT table_name, column_name, value, count(*) AS row_count
FROM checked_cells
NATURAL JOIN declared_checks
WHERE check_name = 'unique' AND value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
