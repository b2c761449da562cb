WITH spellings AS (
    SELECT nacionalidad, count(*) AS n, sum(total_n) AS summed,
        trim(regexp_replace(
            translate(regexp_replace(lower(nacionalidad), '[\x{0300}-\x{036F}]', '', 'g'), 'áéíóúüñ', 'aeiouun'),
            '[[:space:]]+', ' ', 'g'), ' ') AS name_key
    FROM typed_arrivals
    GROUP BY nacionalidad
)
SELECT name_key, first(nacionalidad ORDER BY n DESC, nacionalidad) AS display_name,
    count(*) AS n_spellings, sum(n)::BIGINT AS n_records, sum(summed)::BIGINT AS visitors
FROM spellings
WHERE name_key <> ''
GROUP BY ALL
