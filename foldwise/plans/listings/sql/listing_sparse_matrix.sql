WITH numbers AS (
    SELECT listing_id, coalesce(COLUMNS(* EXCLUDE listing_id)::DOUBLE, -999)
    FROM (SELECT listing_id, bathrooms, bedrooms, latitude, longitude, price FROM listings)
    JOIN {{listing_row_features}} USING (listing_id)
),
cells AS (
    SELECT listing_id, 1 AS block, name, value FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE listing_id))
    UNION ALL
    SELECT listing_id, 2, name || '=' || value, 1
    FROM (UNPIVOT {{plain_listings}} ON manager_id, building_id, display_address, street_address)
    UNION ALL
    SELECT listing_id, 3, 'term:' || term, n FROM {{listing_tag_word_counts}}
),
slots AS (
    SELECT block, name, count(*) OVER ()::INT AS n_slots, (row_number() OVER (
        ORDER BY block, list_position((SELECT list(column_name) FROM (DESCRIBE FROM numbers)), name), name
    ) - 1)::INT AS slot
    FROM (SELECT DISTINCT block, name FROM cells)
)
SELECT listing_id, n_slots, list(slot ORDER BY slot) AS slot_indices, list(name ORDER BY slot) AS slot_names,
    list(value ORDER BY slot) AS slot_values
FROM cells JOIN slots USING (block, name) WHERE value <> 0
GROUP BY listing_id, n_slots
