WITH RECURSIVE streets AS (
    SELECT codigo_postal, calle, count(*) AS records FROM cleaned_rows
    WHERE codigo_postal != '' AND calle != '' GROUP BY ALL
), links AS MATERIALIZED (
    SELECT codigo_postal, a.calle AS other, b.calle AS next FROM streets a JOIN streets b USING (codigo_postal)
    WHERE length(a.calle) >= 8 AND length(b.calle) >= 8 AND levenshtein(a.calle, b.calle) <= 2
), reached(codigo_postal, calle, other) AS (
    SELECT codigo_postal, calle, calle FROM streets
    UNION
    SELECT codigo_postal, calle, next FROM reached JOIN links USING (codigo_postal, other)
)
SELECT s.codigo_postal, s.calle, first(o.calle ORDER BY o.records DESC, o.calle) AS preferred_calle,
    s.records, count(*) AS variants
FROM streets s JOIN reached USING (codigo_postal, calle)
JOIN streets o ON o.codigo_postal = s.codigo_postal AND o.calle = other
GROUP BY s.codigo_postal, s.calle, s.records
