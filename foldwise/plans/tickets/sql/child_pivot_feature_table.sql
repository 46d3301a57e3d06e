WITH children AS (
    SELECT *, CASE WHEN o_orderdate < DATE '2000-01-01' THEN o_orderstatus END AS label
    FROM orders JOIN lineitem ON o_orderkey = l_orderkey
),
cells AS (
    SELECT o_orderkey, label, 'event' AS family, l_suppkey::VARCHAR AS level, 1.0::DOUBLE AS volume FROM children
    UNION ALL SELECT o_orderkey, label, 'log', l_partkey::VARCHAR, if(isfinite(l_quantity), l_quantity, 0) FROM children
    UNION ALL SELECT o_orderkey, label, 'resource', l_returnflag, 1 FROM children
    UNION ALL SELECT o_orderkey, label, 'severity', l_linestatus, 1 FROM children
),
levels AS (
    SELECT family, level, bool_or(label IS NULL) AS in_test, first(label ORDER BY label IS NULL, n DESC, label) AS usual,
        row_number() OVER (PARTITION BY family ORDER BY sum(n) DESC, try_cast(level AS BIGINT)) AS place
    FROM (SELECT family, level, label, count(*) AS n FROM cells WHERE level IS NOT NULL GROUP BY ALL)
    GROUP BY family, level
),
names AS (
    SELECT family, level,
        CASE WHEN family = 'event' AND place > 33 OR family = 'log' AND place > 128 THEN 'others_' || usual
            WHEN family <> 'log' OR in_test THEN level END AS level_name
    FROM levels
)
SELECT o_orderkey, family, level_name, sum(volume) AS feature_value
FROM cells JOIN names USING (family, level) WHERE level_name IS NOT NULL GROUP BY ALL
UNION ALL
SELECT o_orderkey, 'location', 'count', count(o_custkey) OVER (PARTITION BY o_custkey) FROM orders
