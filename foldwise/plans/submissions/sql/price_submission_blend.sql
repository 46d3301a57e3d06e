WITH aligned AS (
    SELECT deal_id,
        any_value(price_doc) FILTER (file_name = 'price_a.csv') AS a,
        any_value(price_doc) FILTER (file_name = 'price_b.csv') AS b,
        any_value(price_doc) FILTER (file_name = 'price_c.csv') AS c
    FROM submissions WHERE file_name IN ('price_a.csv', 'price_b.csv', 'price_c.csv') AND deal_id IS NOT NULL GROUP BY deal_id
)
SELECT deal_id, (a + b + c) / 3 AS mean_price,
    CASE WHEN a > 0 AND b > 0 AND c > 0 THEN exp(0.78 * (0.714 * ln(a) + 0.286 * ln(b)) + 0.22 * ln(c)) END AS geometric_price
FROM aligned
