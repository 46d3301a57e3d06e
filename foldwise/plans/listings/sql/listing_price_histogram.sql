-- In hundredths, the 99th percentile of whole prices is a whole number, so bins are found without rounding.
WITH ends AS (SELECT min(price)::HUGEINT * 100 AS lo, round(quantile_cont(price, 0.99) * 100)::HUGEINT AS hi FROM listings),
counts AS (
    SELECT (SELECT CASE WHEN price * 100 >= hi THEN 49 ELSE (price * 100 - lo) * 50 // (hi - lo) END FROM ends) AS bin_no,
        count(*) AS n
    FROM listings GROUP BY bin_no
)
SELECT bin_no::INT AS bin_no, (lo + bin_no * (hi - lo) / 50) / 100 AS bin_start, (lo + (bin_no + 1) * (hi - lo) / 50) / 100 AS bin_end,
    coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(50)) AS bin_no FROM ends WHERE lo IS NOT NULL) LEFT JOIN counts USING (bin_no)
