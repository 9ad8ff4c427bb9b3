-- uses: product_links
WITH RECURSIVE flows AS MATERIALIZED (
    SELECT
        source,
        target,
        weight / sum(weight) OVER (PARTITION BY source) AS share,
        count(DISTINCT source) OVER () AS products
    FROM product_links
),
scores (step, product_id, links, score) AS (
    SELECT 0, source, count(*), 1 / max(products) FROM flows GROUP BY source
    UNION ALL
    SELECT step + 1, target, count(*), 0.15 / max(products) + 0.85 * sum(score * share)
    FROM scores
    JOIN flows ON source = product_id
    WHERE step < 20
    GROUP BY step, target
)
SELECT product_id, links, score FROM scores WHERE step = 20
