-- Both topics with their payloads as text. A damaged one is cut into UTF-8 sequences, each as far as
-- it is valid, and every incomplete sequence becomes U+FFFD.
SELECT *,
    coalesce(try(decode(payload)), array_to_string([
        coalesce(try(decode(unhex(bytes))), chr(65533))
        FOR bytes IN regexp_extract_all(hex(payload),
            '(C[2-9A-F]|D.)[89AB].|(E0[AB].|ED[89].|E[1-9A-CEF][89AB].)([89AB].)?'
            || '|(F0[9AB].|F48.|F[1-3][89AB].)([89AB].){0,2}|..')], '')) AS body
FROM (SELECT 'json' AS topic, * FROM json_messages UNION ALL SELECT 'text', * FROM text_messages)
