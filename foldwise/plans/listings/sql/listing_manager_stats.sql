SELECT listing_id,
    count(*) OVER manager AS man_count,
    sum(COLUMNS('^(price|bedrooms|bathrooms|rooms|price_per_room)$')::DOUBLE) OVER manager AS 'man_\1_sum',
    avg(COLUMNS('^(price|bedrooms|bathrooms|rooms|price_per_room|listing_id)$')) OVER manager AS 'man_\1_mean',
    median(COLUMNS('^(price|bedrooms|bathrooms|rooms|price_per_room|listing_id)$')) OVER manager AS 'man_\1_median'
FROM (SELECT *, bedrooms + bathrooms AS rooms, price / nullif(rooms, 0) AS price_per_room FROM listings)
WINDOW manager AS (PARTITION BY manager_id)
