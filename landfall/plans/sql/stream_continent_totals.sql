SELECT c.codigo_iso IS NOT NULL AS is_listed, continente, count(*) AS n_messages,
    sum(total)::BIGINT AS total_visitantes
FROM json_records m
LEFT JOIN country_codes c
    ON c.codigo_iso = lpad(nullif(m.codigo_iso, ''), greatest(length(m.codigo_iso), 3)::INT, '0')
GROUP BY ALL
