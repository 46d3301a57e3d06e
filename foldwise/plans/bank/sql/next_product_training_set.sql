WITH panel AS (
    SELECT ncodpers, fecha_dato, catalogue[3:] AS names, [name FOR name IN held IF name IN catalogue[3:]] AS held FROM {{holdings}}
),
lagged AS (
    SELECT june.ncodpers, year(june.fecha_dato) = 2015 AS is_train, june.names, june.held,
        coalesce(any_value(past.held) FILTER (month(past.fecha_dato) = 5), []) AS lag_1,
        coalesce(any_value(past.held) FILTER (month(past.fecha_dato) = 4), []) AS lag_2,
        coalesce(any_value(past.held) FILTER (month(past.fecha_dato) = 3), []) AS lag_3,
        coalesce(any_value(past.held) FILTER (month(past.fecha_dato) = 2), []) AS lag_4,
        coalesce(any_value(past.held) FILTER (month(past.fecha_dato) = 1), []) AS lag_5
    FROM panel june JOIN panel past ON june.ncodpers = past.ncodpers AND year(june.fecha_dato) = year(past.fecha_dato)
    WHERE june.fecha_dato IN (DATE '2015-06-28', DATE '2016-06-28')
    GROUP BY ALL
)
SELECT ncodpers, CASE WHEN is_train THEN 'train' ELSE 'test' END AS split,
    unnest(CASE WHEN is_train THEN [name FOR name IN held IF name NOT IN lag_1] ELSE [''] END) AS added_product,
    lag_1, lag_2, lag_3, lag_4, lag_5,
    [name FOR name IN names IF list_contains(lag_1 || lag_2 || lag_3 || lag_4 || lag_5, name)] AS held_recently
FROM lagged
