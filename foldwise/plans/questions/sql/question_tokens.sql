SELECT pair_id, side, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
FROM (
    SELECT *, regexp_extract_all(clean, '[a-z0-9]+') AS tokens
    FROM (UNPIVOT {{clean_questions}} ON clean1, clean2 INTO NAME side VALUE clean)
)
