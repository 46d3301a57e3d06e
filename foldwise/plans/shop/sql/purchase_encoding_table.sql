SELECT transaction_id,
    CASE gender WHEN 'F' THEN 0 WHEN 'M' THEN 1 END AS gender_code,
    CASE sales_executive_category WHEN 'A' THEN 0 WHEN 'B' THEN 1 WHEN 'C' THEN 2 END AS seller_code,
    count(amount) OVER client AS client_count,
    coalesce(min(amount) OVER client, 0) AS client_min,
    coalesce(max(amount) OVER client, 0) AS client_max,
    coalesce(avg(amount) OVER client, 0) AS client_mean,
    coalesce(quantile_cont(amount, 0.25) OVER client, 0) AS client_p25,
    coalesce(quantile_cont(amount, 0.75) OVER client, 0) AS client_p75,
    CASE WHEN product_category IS NULL THEN 0 ELSE count(amount) OVER category END AS category_count,
    coalesce(min(amount) OVER category, 0) AS category_min,
    coalesce(max(amount) OVER category, 0) AS category_max,
    coalesce(avg(amount) OVER category, 0) AS category_mean,
    coalesce(quantile_cont(amount, 0.25) OVER category, 0) AS category_p25,
    coalesce(quantile_cont(amount, 0.75) OVER category, 0) AS category_p75,
    count(amount) OVER store AS store_count,
    coalesce(min(amount) OVER store, 0) AS store_min,
    coalesce(max(amount) OVER store, 0) AS store_max,
    coalesce(avg(amount) OVER store, 0) AS store_mean,
    coalesce(quantile_cont(amount, 0.25) OVER store, 0) AS store_p25,
    coalesce(quantile_cont(amount, 0.75) OVER store, 0) AS store_p75
FROM (SELECT *, transaction_amount AS amount FROM shop_transactions)
WINDOW client AS (PARTITION BY client_id), category AS (PARTITION BY product_category), store AS (PARTITION BY store_id)
