SELECT direccion_homologada AS address, count(*) AS records,
    count(DISTINCT (raw.calle, numext, numint, raw.colonia, codigopostal)) AS spellings
FROM cleaned_rows JOIN registry raw USING (record_id) GROUP BY ALL
