WITH complete AS (SELECT * FROM question_pairs WHERE question1 IS NOT NULL AND question2 IS NOT NULL),
nodes AS (
    SELECT node, list(neighbour) AS neighbours
    FROM (SELECT question1 AS node, question2 AS neighbour FROM complete UNION SELECT question2, question1 FROM complete)
    GROUP BY node
),
counts AS (
    SELECT pair_id, coalesce(len(a.neighbours), 0) AS q1_freq, coalesce(len(b.neighbours), 0) AS q2_freq,
        coalesce(len(list_intersect(a.neighbours, b.neighbours)), 0) AS shared
    FROM question_pairs LEFT JOIN nodes a ON a.node = question1 LEFT JOIN nodes b ON b.node = question2
)
SELECT *,
    coalesce(
        (COLUMNS('^(q._freq|shared)$') - avg(COLUMNS('^(q._freq|shared)$')) OVER ())
            / nullif(stddev_pop(COLUMNS('^(q._freq|shared)$')) OVER (), 0),
        0
    ) AS '\1_z'
FROM counts
