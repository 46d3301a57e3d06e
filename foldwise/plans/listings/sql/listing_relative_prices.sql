SELECT listing_id,
    price / nullif(avg(price) OVER (PARTITION BY manager_id), 0) AS price_to_manager,
    price / nullif(avg(price) OVER (PARTITION BY building_id), 0) AS price_to_building,
    CASE WHEN bedrooms IS NOT NULL THEN price / nullif(avg(price) OVER (PARTITION BY bedrooms), 0) END AS price_to_bedrooms
FROM listings
