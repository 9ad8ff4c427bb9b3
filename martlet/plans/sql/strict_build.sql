-- uses: declared_checks, quality_report
WITH results AS MATERIALIZED (FROM quality_report NATURAL JOIN declared_checks),
needs (mart, table_name) AS (
    VALUES
        ('dim_products', 'category_map'),
        ('dim_customers_unique', 'dim_customers'),
        ('dim_customers_unique', 'fct_orders')
),
skipped AS (SELECT mart FROM needs NATURAL JOIN results WHERE NOT passed),
marked AS (
    SELECT *, NOT EXISTS (FROM skipped WHERE mart IN (table_name, parent_table)) AS ran FROM results
)
SELECT
    table_name,
    CASE
        WHEN NOT bool_or(ran) THEN 'skipped'
        WHEN bool_or(ran AND NOT passed) THEN 'failed'
        ELSE 'passed'
    END AS status,
    (count(*) FILTER (ran))::INT AS checks_run,
    (count(*) FILTER (ran AND NOT passed))::INT AS checks_failed
FROM marked
GROUP BY table_name
