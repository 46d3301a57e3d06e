SELECT column_name,
    CASE cell.kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(cell.kind) END AS data_type,
    count(DISTINCT cell.content) AS n_distinct, count(*) - count(cell.content) AS n_null
FROM (
    UNPIVOT (SELECT {kind: typeof(COLUMNS(*)), content: COLUMNS(*)::VARCHAR} FROM outlet_products)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
GROUP BY ALL
