SELECT (row_number() OVER (ORDER BY count(*) DESC, token))::INT AS token_id, token, count(*) AS occurrences
FROM {{question_tokens}} GROUP BY token QUALIFY token_id < 200000
