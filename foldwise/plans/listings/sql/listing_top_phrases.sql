WITH texts AS (SELECT 'tag' AS kind, unnest(features) AS raw FROM listings UNION ALL SELECT 'address', display_address FROM listings),
counts AS (
    SELECT kind, replace(regexp_replace(raw, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ' ', '_') AS phrase, count(*) AS n
    FROM texts GROUP BY ALL
)
SELECT kind, (row_number() OVER (PARTITION BY kind ORDER BY n DESC, phrase))::INT AS place, phrase, n
FROM counts WHERE phrase <> '' QUALIFY place <= 40
