SELECT country_code, country_name, count(DISTINCT nacionalidad) AS n_spellings,
    sum(n_records)::BIGINT AS n_records, sum(visitors)::BIGINT AS visitors,
    sum(if(nacionalidad = country_name, 0, visitors))::BIGINT AS misfiled_visitors
FROM (
    SELECT * REPLACE (if(edit_share > 0.25, NULL, country_code) AS country_code,
        if(edit_share > 0.25, NULL, country_name) AS country_name)
    FROM resolved_pairs
)
GROUP BY ALL
