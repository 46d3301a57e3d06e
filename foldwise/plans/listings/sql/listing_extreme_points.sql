WITH points AS (
    SELECT 'north' AS direction, listing_id, latitude AS coordinate, -latitude AS inwards FROM listings
    UNION ALL SELECT 'south', listing_id, latitude, latitude FROM listings
    UNION ALL SELECT 'east', listing_id, longitude, -longitude FROM listings
    UNION ALL SELECT 'west', listing_id, longitude, longitude FROM listings
)
SELECT direction, (row_number() OVER (PARTITION BY direction ORDER BY inwards, listing_id))::INT AS place, listing_id, coordinate
FROM points WHERE coordinate IS NOT NULL QUALIFY place <= 20
