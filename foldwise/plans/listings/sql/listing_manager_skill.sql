WITH managers AS (
    SELECT manager_id, count(interest_level) AS manager_labelled, avg(low) AS low, avg(medium) AS medium, avg(high) AS high
    FROM {{plain_listings}} GROUP BY manager_id
),
filled AS (
    SELECT manager_id, manager_labelled,
        CASE WHEN manager_labelled >= 20 THEN COLUMNS('^(low|medium|high)$')
            ELSE avg(COLUMNS('^(low|medium|high)$')) FILTER (manager_labelled >= 20) OVER () END AS '\1_frac'
    FROM managers
)
SELECT listing_id, filled.* EXCLUDE (manager_id), 2 * high_frac + medium_frac AS manager_skill
FROM listings JOIN filled USING (manager_id)
