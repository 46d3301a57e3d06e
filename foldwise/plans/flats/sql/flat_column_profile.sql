SELECT column_name, count(cell) AS n_values, count(*) - count(cell) AS n_null, n_null / count(*) AS null_share,
    count(DISTINCT cell) AS n_distinct, avg(cell) AS mean_value, stddev_samp(cell) AS std_value, min(cell) AS min_value,
    quantile_cont(cell, 0.25) AS p25, quantile_cont(cell, 0.5) AS p50, quantile_cont(cell, 0.75) AS p75, max(cell) AS max_value
FROM (SELECT * EXCLUDE (deal_id, deal_date, sub_area, product_type, ecology) FROM flat_deals)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
