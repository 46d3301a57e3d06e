WITH months AS (
    SELECT store_id, date_trunc('month', day)::DATE AS month_start, count(*) AS n,
        (row_number() OVER (PARTITION BY store_id ORDER BY month_start) - 1)::INT AS step
    FROM {{dated_transactions}} GROUP BY store_id, month_start
),
lines AS (
    SELECT *,
        CASE WHEN count(*) OVER store = 1 THEN n
            ELSE regr_intercept(n, step) OVER store + step * regr_slope(n, step) OVER store END AS trend,
        CASE WHEN count(*) OVER store = 1 THEN ln(n)
            ELSE regr_intercept(ln(n), step) OVER store + step * regr_slope(ln(n), step) OVER store END AS log_trend
    FROM months WINDOW store AS (PARTITION BY store_id)
)
SELECT store_id, month_start, step, n,
    CASE WHEN abs(COLUMNS('trend|residual')) <= 1e-9 THEN 0 ELSE COLUMNS('trend|residual') END
FROM (SELECT *, n - trend AS residual, ln(n) - log_trend AS log_residual FROM lines)
