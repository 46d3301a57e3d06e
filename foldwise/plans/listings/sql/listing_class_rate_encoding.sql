SELECT listing_id,
    avg(COLUMNS('^(low|medium|high)$')) OVER managers AS 'manager_level_\1',
    avg(COLUMNS('^(low|medium|high)$')) OVER buildings AS 'building_level_\1',
    CASE WHEN display_address IS NOT NULL THEN avg(COLUMNS('^(low|medium|high)$')) OVER displays END AS 'display_level_\1',
    CASE WHEN street_address IS NOT NULL THEN avg(COLUMNS('^(low|medium|high)$')) OVER streets END AS 'street_level_\1',
    CASE WHEN bathrooms IS NOT NULL AND count(fold) OVER baths >= 5
        THEN avg(COLUMNS('^(low|medium|high)$')) OVER baths END AS 'manager_bath_level_\1'
FROM {{plain_listings}}
WINDOW
    managers AS (PARTITION BY manager_id ORDER BY fold RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP),
    buildings AS (PARTITION BY building_id ORDER BY fold RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP),
    displays AS (PARTITION BY display_address ORDER BY fold RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP),
    streets AS (PARTITION BY street_address ORDER BY fold RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP),
    baths AS (
        PARTITION BY manager_id, bathrooms ORDER BY fold RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    )
