WITH usual_sizes AS (
    SELECT outlet_type, outlet_size AS usual_size FROM outlet_products WHERE outlet_size IS NOT NULL
    GROUP BY outlet_type, outlet_size
    QUALIFY row_number() OVER (PARTITION BY outlet_type ORDER BY count(*) DESC, outlet_size) = 1
),
products AS (
    SELECT *, avg(item_weight) OVER item AS usual_weight, avg(nullif(item_visibility, 0)) OVER item AS usual_visibility
    FROM outlet_products WINDOW item AS (PARTITION BY item_identifier)
)
SELECT item_identifier, outlet_identifier,
    CASE WHEN item_outlet_sales IS NULL THEN 'test' ELSE 'train' END AS split,
    coalesce(item_weight, usual_weight) AS item_weight,
    coalesce(nullif(item_visibility, 0), usual_visibility) AS item_visibility,
    coalesce(nullif(item_visibility, 0), usual_visibility) / nullif(usual_visibility, 0) AS visibility_ratio,
    coalesce(outlet_size, usual_size) AS outlet_size,
    CASE left(item_identifier, 2) WHEN 'FD' THEN 'Food' WHEN 'DR' THEN 'Drinks' WHEN 'NC' THEN 'Non-Consumable' END AS item_family,
    CASE WHEN item_identifier LIKE 'NC%' THEN 'Non-Edible'
        WHEN item_fat_content IN ('LF', 'low fat') THEN 'Low Fat'
        WHEN item_fat_content = 'reg' THEN 'Regular'
        ELSE item_fat_content END AS fat_content,
    2013 - outlet_establishment_year AS outlet_years,
    (dense_rank() OVER (ORDER BY outlet_identifier) - 1)::INT AS outlet_code
FROM products LEFT JOIN usual_sizes USING (outlet_type)
