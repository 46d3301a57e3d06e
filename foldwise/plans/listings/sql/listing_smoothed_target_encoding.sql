WITH pooled AS (
    SELECT *,
        CASE WHEN count(*) OVER (PARTITION BY manager_id) > 1 THEN manager_id END AS manager,
        CASE WHEN count(*) OVER (PARTITION BY building_id) > 1 THEN building_id END AS building
    FROM {{plain_listings}}
),
evidence AS (
    SELECT listing_id,
        avg(COLUMNS('^(medium|high)$')) OVER () AS 'prior_\1',
        avg(COLUMNS('^(medium|high)$')) OVER managers AS 'manager_\1',
        avg(COLUMNS('^(medium|high)$')) OVER buildings AS 'building_\1',
        1 / (1 + exp(5 - count(fold) OVER managers)) AS manager_trust,
        1 / (1 + exp(5 - count(fold) OVER buildings)) AS building_trust
    FROM pooled
    WINDOW
        managers AS (PARTITION BY manager ORDER BY fold RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP),
        buildings AS (PARTITION BY building ORDER BY fold RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
)
SELECT listing_id,
    prior_medium + coalesce(manager_trust * (manager_medium - prior_medium), 0) AS manager_mean_medium,
    prior_high + coalesce(manager_trust * (manager_high - prior_high), 0) AS manager_mean_high,
    prior_medium + coalesce(building_trust * (building_medium - prior_medium), 0) AS building_mean_medium,
    prior_high + coalesce(building_trust * (building_high - prior_high), 0) AS building_mean_high
FROM evidence
