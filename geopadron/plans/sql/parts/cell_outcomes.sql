WITH results AS (
    SELECT record_id, field, result FROM cleaned_table UNPIVOT INCLUDE NULLS (result FOR field IN (
        nombres_de_pila AS nombre, ap_paterno AS apellidopaterno, ap_materno AS apellidomaterno,
        fecha_nacimiento AS fechanacimiento, calle, num_ext AS numext, num_int AS numint, colonia,
        codigo_postal AS codigopostal, telefono, celular, correo, id_parentesco AS idparentesco,
        fecha_registro AS fecharegistro, nombre_programa AS nombre_1))
)
SELECT field, value AS raw_value,
    CASE WHEN stripped(value) = '' THEN 'absent' WHEN coalesce(result, '') = '' THEN 'blanked'
         WHEN result = value THEN 'unchanged' ELSE 'changed' END AS outcome
FROM raw_cells JOIN results USING (record_id, field)
