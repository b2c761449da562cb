WITH checked AS (
    SELECT row_id,
        NOT coalesce(year_no BETWEEN 1900 AND 2100, false) AS bad_year,
        month_no IS NULL AS bad_month,
        nacionalidad IS NULL AS no_nationality,
        code IS NULL OR code NOT IN (SELECT codigo_iso FROM country_codes) AS unlisted_code,
        NOT coalesce(total_n >= 0 AND (femenino IS NULL OR femenino_n >= 0)
            AND (masculino IS NULL OR masculino_n >= 0)
            AND (indefinido IS NULL OR indefinido_n >= 0), false) AS bad_count,
        NOT bad_count AND femenino_n::BIGINT + masculino_n + coalesce(indefinido_n, 0) <> total_n
            AS sum_mismatch,
        latitud_longitud IS NOT NULL AND NOT on_map AS bad_coordinates
    FROM typed_arrivals
)
SELECT row_id, rule
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE row_id) INTO NAME rule VALUE is_broken)
WHERE is_broken
