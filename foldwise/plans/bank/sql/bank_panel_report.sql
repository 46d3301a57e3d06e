WITH snapshots AS (SELECT DISTINCT *, strftime(fecha_dato, '%Y%m') = '201606' AS is_test FROM bank_snapshots),
train AS (SELECT * FROM snapshots WHERE NOT is_test),
customers AS (SELECT count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test FROM snapshots GROUP BY ncodpers),
overlap AS (
    SELECT count(*) FILTER (n_train > 0) AS train, count(*) FILTER (n_test > 0) AS test,
        count(*) FILTER (n_train > 0 AND n_test > 0) AS "both",
        count(*) FILTER (n_test = 0) AS train_only, count(*) FILTER (n_train = 0) AS test_only
    FROM customers
)
SELECT 'customers' AS section, * FROM (UNPIVOT overlap ON COLUMNS(*) INTO NAME item VALUE n)
UNION ALL SELECT 'snapshots', n_train::VARCHAR, count(*) FROM customers WHERE n_train > 0 GROUP BY ALL
UNION ALL SELECT 'month', strftime(fecha_dato, '%Y%m'), count(*) FROM train GROUP BY ALL
UNION ALL SELECT 'join_month', coalesce(strftime(fecha_alta, '%Y%m'), 'NA'), count(*) FROM train GROUP BY ALL
UNION ALL SELECT 'product', * FROM (UNPIVOT (SELECT count(CASE WHEN COLUMNS('_ult1$') = 1 THEN 1 END) FROM train) ON COLUMNS(*))
