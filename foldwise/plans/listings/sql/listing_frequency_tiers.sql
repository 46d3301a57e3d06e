-- A count reaches the p-th percentile exactly if the last rank that holds this count is at least p percent of all ranks.
WITH counts AS (
    SELECT 'manager' AS kind, manager_id AS level, count(*) AS n FROM listings GROUP BY level
    UNION ALL
    SELECT 'building', building_id, count(*) FROM listings GROUP BY building_id
),
ranks AS (
    SELECT *, count(*) OVER (PARTITION BY kind ORDER BY n) - 1 AS reached, count(*) OVER (PARTITION BY kind) - 1 AS highest
    FROM counts
),
tiers AS (
    SELECT kind, level, [(reached * 100 >= highest * (100 - t))::INT FOR t IN [1, 2, 5, 10, 15, 20, 25, 30, 50]] AS flags
    FROM ranks
)
SELECT listing_id,
    m.flags[1] AS top_1_manager, m.flags[2] AS top_2_manager, m.flags[3] AS top_5_manager,
    m.flags[4] AS top_10_manager, m.flags[5] AS top_15_manager, m.flags[6] AS top_20_manager,
    m.flags[7] AS top_25_manager, m.flags[8] AS top_30_manager, m.flags[9] AS top_50_manager,
    b.flags[1] AS top_1_building, b.flags[2] AS top_2_building, b.flags[3] AS top_5_building,
    b.flags[4] AS top_10_building, b.flags[5] AS top_15_building, b.flags[6] AS top_20_building,
    b.flags[7] AS top_25_building, b.flags[8] AS top_30_building, b.flags[9] AS top_50_building
FROM listings
JOIN tiers m ON m.kind = 'manager' AND m.level = manager_id
JOIN tiers b ON b.kind = 'building' AND b.level = building_id
