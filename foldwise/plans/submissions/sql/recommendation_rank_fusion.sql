WITH lists AS (
    SELECT DISTINCT ncodpers, file_name, regexp_extract_all(coalesce(added_products, ''), '[^\t-\r\x85\pZ]+')[:7] AS names
    FROM submissions WHERE file_name IN ('products_a.csv', 'products_b.csv') AND ncodpers IS NOT NULL
),
totals AS (
    SELECT ncodpers, name, sum(CASE file_name WHEN 'products_a.csv' THEN 12 ELSE 8 END * (8 - place)) AS points,
        min(file_name || place) AS first_seen
    FROM (SELECT *, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM lists) GROUP BY ncodpers, name
),
fused AS (SELECT ncodpers, array_to_string(list(name ORDER BY points DESC, first_seen)[:7], ' ') AS best FROM totals GROUP BY ncodpers)
SELECT ncodpers, coalesce(best, '') AS added_products
FROM (SELECT ncodpers FROM lists GROUP BY ncodpers HAVING count(*) = 2) LEFT JOIN fused USING (ncodpers)
