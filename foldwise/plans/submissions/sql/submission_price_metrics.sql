WITH lines AS (
    SELECT DISTINCT file_name, deal_id, deal_date, CASE WHEN s.price_doc < 0 THEN 1 ELSE s.price_doc END AS p, d.price_doc AS y
    FROM submissions s JOIN flat_deals d USING (deal_id)
    WHERE starts_with(file_name, 'price_') AND s.price_doc IS NOT NULL AND d.price_doc >= 0
)
SELECT file_name, deal_year, count(*) AS n_scored, sqrt(avg((p - y) ** 2)) AS rmse, sqrt(avg((ln(1 + p) - ln(1 + y)) ** 2)) AS rmsle,
    CASE WHEN count(DISTINCT y) > 1 THEN 1 - avg((p - y) ** 2) / var_pop(y) END AS r2
FROM (SELECT *, unnest(['all', year(deal_date)::VARCHAR]) AS deal_year FROM lines) GROUP BY file_name, deal_year
