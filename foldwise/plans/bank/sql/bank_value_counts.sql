WITH texts AS (
    SELECT COLUMNS(lambda name: name NOT LIKE '%_ult1' AND name NOT IN ('ncodpers', 'fecha_dato', 'fecha_alta', 'age', 'antiguedad', 'renta'))
    FROM bank_snapshots
)
SELECT column_name, coalesce(level, '') AS level_text, level IS NULL AS is_null, count(*) AS n,
    count(*) / (SELECT count(*) FROM texts) AS share, count(*) OVER (PARTITION BY column_name) AS n_levels
FROM texts UNPIVOT INCLUDE NULLS (level FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, level
