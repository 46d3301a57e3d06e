SELECT pair_id,
    coalesce(COLUMNS('question(.)'), '').lower().regexp_replace('[\t-\r\x85\pZ]+', ' ', 'g').trim()
        .regexp_replace('[^a-z0-9^,!./''+=:-]', ' ', 'g')
        .replace('what''s', 'what is ').replace('''s', ' ').replace('''ve', ' have ').replace('can''t', 'cannot ')
        .replace('n''t', ' not ').replace('i''m', 'i am ').replace('''re', ' are ').replace('''d', ' would ').replace('''ll', ' will ')
        .translate(',./''', '    ').regexp_replace('([!^+=:-])', ' \1 ', 'g').regexp_replace('([0-9])k', '\1000', 'g')
        .replace(' e g ', ' eg ').replace(' b g ', ' bg ').replace(' u s ', ' american ').replace(' 9 11 ', '911')
        .replace('e - mail', 'email').replace('j k', 'jk').regexp_replace(' +', ' ', 'g').trim() AS 'clean\1'
FROM question_pairs
