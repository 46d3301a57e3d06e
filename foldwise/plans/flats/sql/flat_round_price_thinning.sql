WITH priced AS (
    SELECT deal_id,
        CASE WHEN deal_date >= DATE '2015-01-01' OR product_type IS DISTINCT FROM 'Investment' THEN 'other'
            WHEN price_doc <= 1e6 THEN '1m' WHEN price_doc = 2e6 THEN '2m' WHEN price_doc = 3e6 THEN '3m' ELSE 'other' END AS stratum,
        price_doc
    FROM flat_deals WHERE price_doc IS NOT NULL
)
SELECT * FROM priced
QUALIFY (row_number() OVER (PARTITION BY stratum ORDER BY deal_id) - 1)
    % CASE stratum WHEN '1m' THEN 10 WHEN '2m' THEN 3 WHEN '3m' THEN 2 ELSE 1 END = 0
