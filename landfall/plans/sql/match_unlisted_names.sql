-- DuckDB counts edits in bytes, so each pair's characters are first mapped to ASCII.
WITH unlisted AS (
    SELECT nacionalidad, count(*) AS n_records, lower(trim(nacionalidad, ' ')) AS spelling
    FROM arrivals
    WHERE nacionalidad <> '' AND nacionalidad NOT IN (SELECT nombre FROM country_codes)
    GROUP BY nacionalidad
), pairs AS (
    SELECT *, array_to_string(list_distinct(string_split(spelling || official, '')), '') AS letters,
        array_to_string([chr(number::INT) FOR number IN range(1, 128)], '') AS stand_ins
    FROM unlisted
    JOIN (SELECT *, lower(trim(nombre, ' ')) AS official FROM country_codes)
        ON length(spelling) BETWEEN length(official) - 2 AND length(official) + 2
), nearest AS (
    SELECT nacionalidad, codigo_iso, nombre, levenshtein(
        translate(spelling, letters, stand_ins), translate(official, letters, stand_ins))::INT AS distance
    FROM pairs
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY nacionalidad ORDER BY distance, codigo_iso) = 1
)
SELECT nacionalidad, n_records, codigo_iso, nombre, distance
FROM unlisted LEFT JOIN nearest USING (nacionalidad)
