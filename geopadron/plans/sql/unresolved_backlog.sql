WITH unplaced AS (
    SELECT codigo_postal, direccion_homologada AS address, if(status = 'found', 'no_section', status) AS reason,
        count(*) AS records
    FROM located_rows WHERE seccion_electoral IS NULL GROUP BY ALL
)
SELECT codigo_postal,
    (row_number() OVER (PARTITION BY codigo_postal ORDER BY records DESC, address))::INTEGER AS work_rank,
    address, reason, records
FROM unplaced QUALIFY work_rank <= 20
