-- uses: declared_checks, check_not_null, check_unique, check_relationships, check_accepted_values
WITH violations AS (
    SELECT table_name, column_name, 'not_null' AS check_name FROM check_not_null
    UNION ALL SELECT table_name, column_name, 'unique' FROM check_unique
    UNION ALL SELECT table_name, column_name, 'relationships' FROM check_relationships
    UNION ALL SELECT table_name, column_name, 'accepted_values' FROM check_accepted_values
)
SELECT
    table_name,
    column_name,
    check_name,
    count(violations.check_name) AS failures,
    failures = 0 AS passed
FROM declared_checks
NATURAL LEFT JOIN violations
GROUP BY table_name, column_name, check_name
