SELECT outlet_type, count(*) AS n_rows, count(item_outlet_sales) AS n_labelled, sum(item_outlet_sales) AS total_sales,
    avg(item_outlet_sales) AS mean_sales, median(item_outlet_sales) AS median_sales,
    first(outlet_size ORDER BY size_rows DESC, outlet_size) AS usual_size
FROM (SELECT *, count(outlet_size) OVER (PARTITION BY outlet_type, outlet_size) AS size_rows FROM outlet_products)
GROUP BY outlet_type
