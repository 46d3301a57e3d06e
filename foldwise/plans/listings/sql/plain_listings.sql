SELECT * REPLACE (
    lower(regexp_replace(display_address, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS display_address,
    lower(regexp_replace(street_address, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS street_address
),
    CASE WHEN interest_level IS NOT NULL THEN (listing_id % 5 + 5) % 5 END AS fold,
    (interest_level = 'low')::INT AS low, (interest_level = 'medium')::INT AS medium, (interest_level = 'high')::INT AS high
FROM listings
