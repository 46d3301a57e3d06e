-- The ROC area by the rank-sum formula, with tied values sharing their mean rank.
WITH outcomes AS (SELECT *, (interest_level <> 'low')::INT AS outcome FROM {{listing_dates}} WHERE interest_level IS NOT NULL),
scores AS (
    SELECT date_kind || '_count' AS feature, outcome, count(*) OVER (PARTITION BY date_kind, day) AS score FROM outcomes
    UNION ALL
    SELECT date_kind || '_rate', outcome, avg(outcome) OVER (PARTITION BY date_kind, day) FROM outcomes
),
ranks AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM scores WINDOW by_score AS (PARTITION BY feature ORDER BY score)
)
SELECT feature, count(*) FILTER (outcome = 1) AS n_positive, count(*) FILTER (outcome = 0) AS n_negative,
    (sum(mean_rank * outcome) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (SELECT unnest(['created_count', 'created_rate', 'image_count', 'image_rate']) AS feature) LEFT JOIN ranks USING (feature)
GROUP BY feature
