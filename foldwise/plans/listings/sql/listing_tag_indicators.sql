WITH tagged AS (
    SELECT listing_id,
        replace(lower(regexp_replace(replace(raw, chr(160), ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), ' ', '_') AS tag
    FROM (SELECT listing_id, unnest(features) AS raw FROM listings) WHERE raw IS NOT NULL
),
vocabulary AS (
    SELECT tag, (row_number() OVER (ORDER BY tag) - 1)::INT AS number FROM tagged GROUP BY tag HAVING count(*) >= 10
),
bags AS (
    SELECT listing_id, list(DISTINCT tag ORDER BY tag) AS tags, list(DISTINCT number ORDER BY number) AS tag_indices
    FROM tagged JOIN vocabulary USING (tag) GROUP BY listing_id
)
SELECT listing_id, coalesce(tags, []) AS tags, coalesce(tag_indices, []) AS tag_indices,
    (SELECT count(*) FROM vocabulary)::INT AS vocabulary_size
FROM listings LEFT JOIN bags USING (listing_id)
