WITH days AS (
    SELECT date_kind, day, count(interest_level) AS train, count(*) - count(interest_level) AS test,
        row_number() OVER (PARTITION BY date_kind ORDER BY day) AS place, count(*) OVER (PARTITION BY date_kind) // 3 AS third
    FROM {{listing_dates}} GROUP BY date_kind, day HAVING train > 0
),
segments AS (
    SELECT *, unnest(['all', CASE WHEN place <= third THEN 'first' WHEN place <= 2 * third THEN 'second' ELSE 'third' END]) AS segment
    FROM days
)
SELECT date_kind, segment, count(*) AS n_dates, min(day) AS first_date, max(day) AS last_date,
    sum(train)::BIGINT AS n_train, sum(test)::BIGINT AS n_test,
    CASE WHEN count(DISTINCT train) > 1 AND count(DISTINCT test) > 1 THEN corr(train, test) END AS correlation
FROM segments GROUP BY date_kind, segment
