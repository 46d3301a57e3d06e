WITH files AS (
    SELECT DISTINCT file_name, unnest(CASE WHEN starts_with(file_name, 'interest_') THEN ['low', 'medium', 'high']
        WHEN starts_with(file_name, 'price_') THEN ['price_doc'] END) AS class
    FROM submissions
),
cells AS (
    SELECT DISTINCT file_name, class, CASE class WHEN 'price_doc' THEN deal_id ELSE listing_id END AS id, score
    FROM (UNPIVOT submissions ON low, medium, high, price_doc INTO NAME class VALUE score)
),
matches AS (
    SELECT a.file_name AS file_a, b.file_name AS file_b, class, a.score AS x, b.score AS y FROM cells a JOIN cells b USING (class, id)
    UNION ALL
    SELECT a.file_name, b.file_name, class, NULL, NULL FROM files a JOIN files b USING (class)
),
parts AS (
    SELECT file_a, file_b, class, count(x) AS n, CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS r
    FROM matches WHERE file_a < file_b GROUP BY file_a, file_b, ROLLUP (class)
)
SELECT file_a, file_b, max(n) AS n_values, max(r) FILTER (class IS NULL) AS pooled,
    CASE WHEN count(r) = count(*) THEN avg(r) FILTER (class IS NOT NULL) END AS class_mean
FROM parts GROUP BY file_a, file_b
