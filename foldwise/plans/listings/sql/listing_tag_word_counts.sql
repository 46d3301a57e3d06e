WITH words AS (
    SELECT listing_id, unnest(regexp_extract_all(replace(lower(raw), ' ', '_'), '[\pL\pN_]{2,}')) AS word
    FROM (SELECT listing_id, unnest(features) AS raw FROM listings)
),
vocabulary AS (
    SELECT word,
        CASE WHEN word IN ('fitness', 'fitness_center', 'gym_in_building', 'gym') THEN 'fitness'
            WHEN word IN ('doorman', 'ft_doorman') THEN 'doorman'
            WHEN word IN ('roof_deck', 'roofdeck') THEN 'roof_deck'
            WHEN word IN ('swimming_pool', 'pool') THEN 'swimming_pool'
            WHEN word IN ('laundry_room', 'laundry_in_unit', 'laundry_in_building', 'site_laundry') THEN 'laundry_room'
        END AS merged
    FROM words WHERE word NOT IN ('and', 'in', 'of', 'on', 'the')
    GROUP BY word ORDER BY count(*) DESC, word LIMIT 150
)
SELECT listing_id, coalesce(merged, word) AS term, CASE WHEN count(merged) > 0 THEN 1 ELSE count(*) END AS n
FROM words JOIN vocabulary USING (word) WHERE word NOT IN ('multi', 'pre')
GROUP BY listing_id, term
