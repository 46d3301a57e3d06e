SELECT doc_id,
    len(list_filter(
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2),
        lambda found: length(found) >= 6)) AS n_assign,
    len(regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]{16,}')) AS n_access,
    len(regexp_extract_all(coalesce(text, ''), '[0-9a-f]{24,}')) AS n_hex
FROM documents
