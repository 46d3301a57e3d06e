WITH lines AS (
    SELECT file_name, interest_level = 'high' AS is_high,
        interest_level = CASE WHEN low >= medium AND low >= high THEN 'low' WHEN medium >= high THEN 'medium' ELSE 'high' END AS hit,
        -ln(least(greatest(CASE interest_level WHEN 'low' THEN low WHEN 'medium' THEN medium ELSE high END, 1e-15), 1)) AS loss,
        1 / count(*) OVER (PARTITION BY file_name, interest_level) AS weight,
        (rank() OVER by_high + count(*) OVER by_high) / 2 AS mean_rank
    FROM {{scored_interest_lines}} WINDOW by_high AS (PARTITION BY file_name ORDER BY high)
)
SELECT file_name, count(*) AS n_scored, avg(hit::INT) AS accuracy, avg(loss) AS log_loss,
    sum(loss * weight) / sum(weight) AS balanced_log_loss,
    (avg(mean_rank) FILTER (is_high) - (count(*) FILTER (is_high) + 1) / 2) / nullif(count(*) FILTER (NOT is_high), 0) AS auc_high
FROM lines GROUP BY file_name
