WITH usual AS (
    SELECT code, year_no, nacionalidad, count(*) AS n_usual
    FROM typed_arrivals
    WHERE code IS NOT NULL AND nacionalidad IS NOT NULL AND year_no BETWEEN 1900 AND 2100 AND total_n >= 0
    GROUP BY code, year_no, nacionalidad
    QUALIFY count(*) * 2 > sum(count(*)) OVER (PARTITION BY code, year_no)
), named AS (
    SELECT * FROM usual JOIN folded_names ON written = nacionalidad
)
SELECT later.code AS codigo_iso, earlier.nacionalidad AS former_name, earlier.year_no AS last_year,
    later.nacionalidad AS new_name, later.year_no AS first_year,
    earlier.n_usual AS former_records, later.n_usual AS new_records
FROM named later ASOF JOIN named earlier ON earlier.code = later.code AND earlier.year_no < later.year_no
WHERE earlier.plain <> later.plain
