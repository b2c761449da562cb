-- Every filed or official name, and what is left of it without case, accents and extra spacing.
SELECT written, trim(regexp_replace(
    translate(regexp_replace(lower(written), '[\x{0300}-\x{036F}]', '', 'g'), 'áéíóúüñ', 'aeiouun'),
    '[[:space:]]+', ' ', 'g'), ' ') AS plain
FROM (SELECT nacionalidad AS written FROM arrivals UNION SELECT nombre FROM country_codes)
