SELECT * FROM (
    SELECT *,
        CASE WHEN regexp_full_match(transaction_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
            THEN try_strptime(left(transaction_date, 7) || '20' || right(transaction_date, 2), '%d-%b-%Y')::DATE
        END AS day
    FROM shop_transactions
) WHERE day IS NOT NULL
