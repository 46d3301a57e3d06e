WITH sequences AS (
    SELECT pair_id,
        list(token_id ORDER BY place) FILTER (side = 'clean1') AS ids1,
        list(token_id ORDER BY place) FILTER (side = 'clean2') AS ids2
    FROM {{question_tokens}} JOIN {{question_vocabulary}} USING (token) GROUP BY pair_id
)
SELECT pair_id, list_concat(repeat([0], 30), coalesce(COLUMNS('^(ids.)$'), []))[-30:] AS '\1'
FROM question_pairs LEFT JOIN sequences USING (pair_id)
