WITH factors AS (
    SELECT [1.011, 1, 1.0236, 1.076, 1.0279, 1.0279, 1.0277, 0.9832, 1.0104, 1.0044, 1.0041,
        0.9902, 1.0126, 1.0086, 1.0169, 1.0112, 0.9932, 0.9815, 0.9834, 0.9831, 0.99903]::DOUBLE[] AS growth
),
rates AS (
    SELECT (DATE '2011-01-01' + INTERVAL (3 * (step - 1)) MONTH)::DATE AS quarter_start, 1 / list_product(growth[step:]) AS chained
    FROM (SELECT growth, generate_subscripts(growth, 1) AS step FROM factors)
)
SELECT deal_id, quarter_start, coalesce(chained, 1) AS rate, price_doc * rate AS rebased_price
FROM (SELECT *, date_trunc('quarter', deal_date)::DATE AS quarter_start FROM flat_deals) LEFT JOIN rates USING (quarter_start)
