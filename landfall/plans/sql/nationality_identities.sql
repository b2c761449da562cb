WITH RECURSIVE pairs AS (
    SELECT nacionalidad, codigo_iso, count(*) AS n
    FROM arrivals
    WHERE nacionalidad <> '' AND codigo_iso <> ''
    GROUP BY ALL
), links AS (
    SELECT DISTINCT a.codigo_iso AS here, b.codigo_iso AS there FROM pairs a JOIN pairs b USING (nacionalidad)
), reached AS (
    SELECT here, there FROM links
    UNION
    SELECT r.here, l.there FROM reached r JOIN links l ON l.here = r.there
), members AS (
    SELECT *, sum(n) OVER (PARTITION BY nacionalidad) AS name_records
    FROM pairs JOIN (SELECT here AS codigo_iso, min(there) AS root FROM reached GROUP BY here) USING (codigo_iso)
), components AS (
    SELECT root, first(nacionalidad ORDER BY name_records DESC, nacionalidad) AS group_name,
        count(DISTINCT nacionalidad) AS n_names, count(DISTINCT codigo_iso) AS n_codes,
        sum(n)::BIGINT AS group_records
    FROM members
    GROUP BY root
)
SELECT DISTINCT nacionalidad, group_name, n_names, n_codes, group_records
FROM members JOIN components USING (root)
