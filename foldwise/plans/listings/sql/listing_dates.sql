SELECT 'created' AS date_kind, created::TIMESTAMP::DATE AS day, interest_level FROM listings
UNION ALL
SELECT 'image', DATE '1970-01-01' + (time_stamp // 86400)::INT, interest_level FROM listings
WHERE time_stamp BETWEEN 0 AND 253402300799
