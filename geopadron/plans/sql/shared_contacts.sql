WITH uses AS (
    SELECT DISTINCT record_id, id_persona, nullif(direccion_homologada, 'CORREGIDORA, QUERETARO') AS address,
        unnest(['phone', 'phone', 'email']) AS kind, unnest([telefono, celular, correo]) AS contact
    FROM cleaned_rows
)
SELECT kind, contact, count(DISTINCT id_persona) AS persons, count(*) AS records, count(DISTINCT address) AS addresses
FROM uses WHERE contact != '' GROUP BY kind, contact HAVING persons >= 5
