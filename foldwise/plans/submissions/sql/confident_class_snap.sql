WITH lines AS (
    SELECT DISTINCT listing_id, low, medium, high,
        CASE WHEN low + medium + high IS NULL THEN NULL WHEN low >= medium AND low >= high THEN 'low'
            WHEN medium >= high THEN 'medium' ELSE 'high' END AS decided,
        decided IS NOT NULL AND greatest(low, medium, high) > 0.9 AS snapped
    FROM submissions WHERE file_name = 'interest_d.csv' AND listing_id IS NOT NULL
)
SELECT listing_id,
    CASE WHEN snapped THEN (decided = 'low')::DOUBLE ELSE low END AS low,
    CASE WHEN snapped THEN (decided = 'medium')::DOUBLE ELSE medium END AS medium,
    CASE WHEN snapped THEN (decided = 'high')::DOUBLE ELSE high END AS high,
    decided, snapped
FROM lines
