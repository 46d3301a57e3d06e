WITH parsed AS (
    SELECT column_name,
        CASE WHEN regexp_full_match(raw, '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
            THEN try_strptime(left(raw, 7) || '20' || right(raw, 2), '%d-%b-%Y') END AS stated,
        if(column_name = 'dob' AND year(stated) > 2000, stated - INTERVAL 100 YEAR, stated)::DATE AS day
    FROM shop_transactions UNPIVOT INCLUDE NULLS (raw FOR column_name IN (transaction_date, dob))
)
SELECT column_name, count(day) AS n_values, count(*) - count(day) AS n_null,
    min(day) AS first_date, max(day) AS last_date, max(day) - min(day) AS span_days
FROM parsed GROUP BY column_name
