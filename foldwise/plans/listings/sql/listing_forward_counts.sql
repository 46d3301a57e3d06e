WITH binned AS (
    SELECT listing_id, bedrooms, created::TIMESTAMP::DATE - DATE '1970-01-01' AS day,
        len(list_filter(edges, lambda edge: edge < price))::INT AS price_bin
    FROM (SELECT *, quantile_cont(price, [0.2, 0.4, 0.6, 0.8]) OVER () AS edges FROM listings)
),
raw AS (
    SELECT *,
        count(*) OVER (PARTITION BY day) AS all_1,
        count(*) OVER (ORDER BY day RANGE BETWEEN CURRENT ROW AND 3 FOLLOWING) AS all_4,
        count(*) OVER (ORDER BY day RANGE BETWEEN CURRENT ROW AND 7 FOLLOWING) AS all_8,
        count(*) OVER (PARTITION BY bedrooms, day) AS bedrooms_1,
        count(*) OVER (PARTITION BY bedrooms ORDER BY day RANGE BETWEEN CURRENT ROW AND 2 FOLLOWING) AS bedrooms_3,
        count(*) OVER (PARTITION BY price_bin, day) AS price_1,
        count(*) OVER (PARTITION BY price_bin ORDER BY day RANGE BETWEEN CURRENT ROW AND 2 FOLLOWING) AS price_3,
        count(*) OVER (ORDER BY day RANGE BETWEEN 3 PRECEDING AND CURRENT ROW) AS past_3
    FROM binned
)
SELECT listing_id, price_bin,
    all_1::DOUBLE AS future_1,
    CASE WHEN day + 3 > max(day) OVER () THEN avg(all_4) OVER () ELSE all_4 END AS future_4,
    CASE WHEN day + 7 > max(day) OVER () THEN avg(all_8) OVER () ELSE all_8 END AS future_8,
    CASE WHEN bedrooms IS NOT NULL THEN bedrooms_1::DOUBLE END AS future_bedrooms_1,
    CASE WHEN bedrooms IS NULL THEN NULL WHEN day + 2 > max(day) OVER beds THEN avg(bedrooms_3) OVER beds
        ELSE bedrooms_3 END AS future_bedrooms_3,
    price_1::DOUBLE AS future_price_1,
    CASE WHEN day + 2 > max(day) OVER bins THEN avg(price_3) OVER bins ELSE price_3 END AS future_price_3,
    past_3
FROM raw WINDOW beds AS (PARTITION BY bedrooms), bins AS (PARTITION BY price_bin)
