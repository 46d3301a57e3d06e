WITH cells AS (
    UNPIVOT (
        SELECT listing_id, manager_id AS manager, building_id AS building, display_address AS display, street_address AS street
        FROM {{plain_listings}}
    ) ON manager, building, display, street INTO NAME kind VALUE raw
),
pooled AS (
    SELECT *, CASE WHEN kind <> 'street' AND count(*) OVER (PARTITION BY kind, raw) = 1 THEN '-1' ELSE raw END AS level FROM cells
),
coded AS (
    SELECT listing_id, kind,
        dense_rank() OVER (PARTITION BY kind ORDER BY level) - 1 AS code,
        dense_rank() OVER (PARTITION BY kind ORDER BY first_id) - 1 AS seen
    FROM (SELECT *, min(listing_id) OVER (PARTITION BY kind, level) AS first_id FROM pooled)
)
SELECT listing_id,
    coalesce(max(COLUMNS('^(code|seen)$')) FILTER (kind = 'manager'), -1) AS 'manager_\1',
    coalesce(max(COLUMNS('^(code|seen)$')) FILTER (kind = 'building'), -1) AS 'building_\1',
    coalesce(max(COLUMNS('^(code|seen)$')) FILTER (kind = 'display'), -1) AS 'display_\1',
    coalesce(max(COLUMNS('^(code|seen)$')) FILTER (kind = 'street'), -1) AS 'street_\1'
FROM listings LEFT JOIN coded USING (listing_id) GROUP BY listing_id
