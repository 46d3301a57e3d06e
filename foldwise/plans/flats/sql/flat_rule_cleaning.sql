WITH living AS (SELECT * REPLACE (if(life_sq > full_sq OR life_sq < 5, NULL, life_sq) AS life_sq) FROM flat_deals),
tiny AS (
    SELECT * REPLACE (
        if(full_sq < 5, NULL, full_sq) AS full_sq, if(kitch_sq >= life_sq OR kitch_sq IN (0, 1), NULL, kitch_sq) AS kitch_sq
    ) FROM living
),
hollow AS (
    SELECT * REPLACE (if(full_sq > if(price_doc IS NULL, 150, 210) AND life_sq / full_sq < 0.3, NULL, full_sq) AS full_sq),
        life_sq > if(price_doc IS NULL, 200, 300) AS is_huge
    FROM tiny
),
zeros AS (
    SELECT deal_id, if(is_huge, NULL, full_sq) AS full_sq, if(is_huge, NULL, life_sq) AS life_sq, kitch_sq,
        nullif(floor_no, 0) AS floor_no, nullif(max_floor, 0) AS max_floor, nullif(num_room, 0) AS num_room,
        if(build_year < 1500, NULL, build_year) AS build_year, nullif(state_code, 33) AS state_code, price_doc
    FROM hollow
),
cleaned AS (SELECT * REPLACE (if(max_floor < floor_no, NULL, max_floor) AS max_floor) FROM zeros)
SELECT *, floor_no / max_floor AS rel_floor, kitch_sq / full_sq AS rel_kitch_sq, life_sq / num_room AS room_size
FROM cleaned WHERE price_doc IS NULL OR price_doc / full_sq BETWEEN 10000 AND 600000
