WITH complete AS (
    SELECT *, ascii(file_name[10]) - ascii('a') + 1 AS member FROM {{scored_interest_lines}}
    WHERE regexp_full_match(file_name, 'interest_[a-d]\.csv') QUALIFY count(*) OVER (PARTITION BY listing_id) = 4
),
votes AS (
    SELECT w, listing_id, interest_level, round(sum(COLUMNS('^(low|medium|high)$') * w[member]), 9) AS '\1'
    FROM (SELECT *, unnest([[1 + n // 8, 1 + n // 4 % 2, 1 + n // 2 % 2, 1 + n % 2]::INT[] FOR n IN range(1, 15)]) AS w FROM complete)
    GROUP BY w, listing_id, interest_level
),
folds AS (
    SELECT w, count(*) AS n,
        avg((interest_level = CASE WHEN low >= medium AND low >= high THEN 'low' WHEN medium >= high THEN 'medium' ELSE 'high' END)::INT)
            AS accuracy
    FROM votes GROUP BY w, (listing_id % 5 + 5) % 5
)
SELECT w[1] AS w_a, w[2] AS w_b, w[3] AS w_c, w[4] AS w_d, sum(n)::BIGINT AS n_listings,
    avg(accuracy) AS accuracy_mean, stddev_pop(accuracy) AS accuracy_std,
    (row_number() OVER (ORDER BY round(avg(accuracy), 12) DESC, w))::INT AS place
FROM folds GROUP BY w
