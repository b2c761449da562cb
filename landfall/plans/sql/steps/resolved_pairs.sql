-- Each filed name and code with its country, found by comparing it with the whole code list. DuckDB
-- counts edits in bytes, so each pair's characters are first mapped to ASCII.
WITH filed AS (
    SELECT nacionalidad, code, plain AS spelling, count(*) AS n_records, sum(total_n)::BIGINT AS visitors
    FROM typed_arrivals LEFT JOIN folded_names ON written = nacionalidad
    WHERE total_n >= 0
    GROUP BY ALL
), compared AS (
    SELECT *, array_to_string([chr(number::INT) FOR number IN range(1, 128)], '') AS stand_ins,
        if(abs(length(spelling) - length(plain)) <= 2, spelling, NULL) AS near,
        array_to_string(list_sort(list_distinct(string_split(near || plain, ''))), '') AS letters,
        levenshtein(translate(near, letters, stand_ins), translate(plain, letters, stand_ins)) AS edits,
        CASE WHEN edits = 0 THEN 1 WHEN code = codigo_iso THEN 2
            WHEN edits <= 2 THEN 3 END AS strength
    FROM filed LEFT JOIN (SELECT * FROM country_codes JOIN folded_names ON written = nombre) ON true
)
SELECT nacionalidad, code AS codigo_iso, n_records, visitors,
    if(strength IS NULL, NULL, c.codigo_iso) AS country_code,
    if(strength IS NULL, NULL, nombre) AS country_name,
    coalesce(['name', 'code', 'near_name'][strength], 'none') AS matched_by,
    if(strength = 3, edits / greatest(length(plain), 1), NULL) AS edit_share
FROM compared c
QUALIFY row_number() OVER (PARTITION BY nacionalidad, code
    ORDER BY strength, edits, code IS DISTINCT FROM c.codigo_iso, c.codigo_iso) = 1
