-- The column `cell`, a Python-style literal, rewritten token by token as JSON; null if malformed.
try_cast(array_to_string(list_transform(
    regexp_extract_all(
        cell,
        '(?s)''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"|[0-9.+-][0-9.eE+-]*|,\s*[\]}]|.'
    ),
    lambda token: CASE
        WHEN regexp_full_match(token, '[\[\]{},:\s]') THEN token
        WHEN length(token) > 1 AND token[1] IN ('''', '"') THEN '"' || array_to_string(
            list_transform(
                regexp_extract_all(token[2:-2], '(?s)\\.|.'),
                lambda piece: CASE
                    WHEN piece = '\x' THEN '\u00'
                    WHEN piece = '\''' THEN ''''
                    WHEN regexp_full_match(piece, '\\[\\"bfnrtu]') THEN piece
                    ELSE (to_json(piece)::VARCHAR)[2:-2]
                END
            ),
            ''
        ) || '"'
        ELSE coalesce(try_cast(token AS DOUBLE)::VARCHAR, '!')
    END
), '') AS JSON)
