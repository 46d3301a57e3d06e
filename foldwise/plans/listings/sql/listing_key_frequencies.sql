WITH counts AS (
    SELECT key_name, count(level) AS n
    FROM listings UNPIVOT INCLUDE NULLS (level FOR key_name IN (display_address, street_address, building_id, manager_id))
    GROUP BY key_name, level
)
SELECT key_name, threshold, count(*) FILTER (n > 0) AS n_values, count(*) FILTER (n > 0 AND n < threshold) AS n_below,
    n_below / nullif(n_values, 0) AS share_below
FROM (SELECT *, unnest([2, 10, 50, 100, 500]) AS threshold FROM counts) GROUP BY key_name, threshold
