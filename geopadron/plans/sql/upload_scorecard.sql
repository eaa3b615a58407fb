SELECT c.source_file, c.uploaded_at, count(*) AS records,
    count(*) FILTER (direccion_homologada = 'CORREGIDORA, QUERETARO') AS no_address,
    count(*) FILTER (c.telefono = '' AND c.celular = '' AND c.correo = '') AS no_contact,
    count(*) FILTER (nombre_completo IS NULL) AS no_full_name,
    count(*) FILTER (born IS NULL OR enrolled IS NULL) AS no_date,
    count(*) FILTER (list_bool_or([regexp_full_match(cell, '\d+\.0')
        FOR cell IN [raw.telefono, raw.celular, codigopostal, numext, numint, idparentesco]])) AS float_damage
FROM cleaned_rows c JOIN registry raw USING (record_id) GROUP BY ALL
