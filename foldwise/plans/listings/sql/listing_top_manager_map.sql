WITH central AS (
    SELECT listing_id, manager_id, latitude, longitude FROM listings
    WHERE listing_id IN (SELECT listing_id FROM {{listing_outlier_caps}} WHERE in_core)
)
SELECT * FROM central
WHERE manager_id IN (SELECT manager_id FROM central GROUP BY manager_id ORDER BY count(*) DESC, manager_id LIMIT 10)
