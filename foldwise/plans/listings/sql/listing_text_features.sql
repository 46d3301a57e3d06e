WITH texts AS (
    SELECT listing_id, building_id, coalesce(description, '') AS body,
        array_to_string(list_transform(
            string_split(regexp_replace(lower(coalesce(display_address, '')), '[[:punct:]]', '', 'g'), ' '),
            lambda piece: CASE piece WHEN 'w' THEN 'west' WHEN 'e' THEN 'east' WHEN 'n' THEN 'north' WHEN 's' THEN 'south'
                WHEN 'st' THEN 'street' WHEN 'ave' THEN 'avenue' ELSE piece END
        ), ' ') AS address,
        regexp_replace(replace(replace(body, '<p><a  website_redacted ', ''), '!<br /><br />', ''), '[[:punct:]]', '', 'g') AS prose
    FROM listings
)
SELECT listing_id, address,
    contains(address, 'street')::INT AS has_street,
    contains(address, 'avenue')::INT AS has_avenue,
    contains(address, 'east')::INT AS has_east,
    contains(address, 'west')::INT AS has_west,
    contains(address, 'north')::INT AS has_north,
    contains(address, 'south')::INT AS has_south,
    (NOT regexp_matches(address, 'street|avenue|east|west|north|south'))::INT AS other_address,
    (building_id = '0')::INT AS zero_building,
    length(regexp_replace(body, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))::INT AS desc_letters,
    (len(string_split(body, '!')) - 1)::INT AS exclamations,
    CASE WHEN regexp_full_match(prose, '[\t-\r\x85\pZ]*') THEN 0 ELSE len(string_split(prose, ' ')) END::INT AS desc_words
FROM texts
