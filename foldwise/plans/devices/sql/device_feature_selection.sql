WITH labelled AS (SELECT device_id, demo_group FROM {{phones}} WHERE demo_group IS NOT NULL),
sizes AS (SELECT histogram(demo_group) AS size, count(*) AS n FROM labelled),
counts AS (
    SELECT feature, count(*) AS support, histogram(demo_group) AS observed
    FROM {{device_features}} JOIN labelled USING (device_id) GROUP BY feature
),
cells AS (
    SELECT feature, support, (SELECT n FROM sizes) AS n, each_group.value::DOUBLE AS size,
        coalesce(observed[each_group.key], 0)::DOUBLE AS ones
    FROM (SELECT *, unnest((SELECT map_entries(size) FROM sizes)) AS each_group FROM counts)
),
scores AS (
    SELECT feature, support, sum((ones - support * size / n) ** 2 / (support * size / n)) AS chi2,
        sum(size * (ones / size - support / n) ** 2) / nullif(count(*) - 1, 0)
            / nullif(sum(ones * (1 - ones / size) ** 2 + (size - ones) * (ones / size) ** 2) / nullif(n - count(*), 0), 0) AS f_value
    FROM cells GROUP BY feature, support, n
)
SELECT *, row_number() OVER (ORDER BY round(chi2, 6) DESC, feature) <= 11155 AS selected FROM scores
