-- The cleaned register, followed by each row's origin and a few values that reports need.
WITH prepared AS (
    SELECT *,
        '\bAV?\b' AS avenue,
        expanded_street(calle_text, avenue) AS street,
        regexp_replace(upper(coalesce(colonia_text, '')), '\bFRACC?\b', 'FRACCIONAMIENTO', 'g') AS area,
        replace(stripped(numext), '-', '') AS house,
        replace(stripped(numint), '-', '') AS unit,
        lower(stripped(correo)) AS email,
        regexp_replace(programa_text, '^[AZ]([A-Z])', '\1') AS label,
        serial_date(fechanacimiento) AS born,
        serial_date(fecharegistro) AS enrolled,
        upper(trim(identificador, ' ')) AS given_id
    FROM plain_rows
), pieces AS (
    SELECT * EXCLUDE (calle, colonia),
        tidy_street(street) AS calle,
        CASE WHEN area IN ('OTRO', 'NAN', 'NONE') OR regexp_full_match(area, '\d+') THEN '' ELSE area END AS colonia,
        tidy_number(house) AS num_ext,
        tidy_number(unit) AS num_int,
        stripped(num_ext) AS house_piece,
        stripped(num_int) AS unit_piece,
        only_digits(codigopostal, 5) AS codigo_postal
    FROM prepared
)
SELECT record_id, idusuario AS id_usuario, idpersona AS id_persona, identificador AS curp,
    nombres_de_pila, ap_paterno, ap_materno,
    strftime(born, '%d/%m/%Y') AS fecha_nacimiento,
    calle, num_ext, num_int, colonia, codigo_postal,
    only_digits(telefono, 10) AS telefono,
    only_digits(celular, 10) AS celular,
    CASE WHEN regexp_full_match(email, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}') THEN email ELSE '' END AS correo,
    CASE idparentesco WHEN '1' THEN 'BENEFICIARIO' ELSE 'DEPENDIENTE' END AS id_parentesco,
    strftime(enrolled, '%d/%m/%Y') AS fecha_registro,
    regexp_replace(trim(regexp_replace(regexp_replace(label, '\d{4}', '', 'g'), ' +', ' ', 'g')),
                   '^(CALENTADOR SOLAR CORREGIDORA) 2$', '\1') AS nombre_programa,
    nombre_completo, 'QUERETARO' AS estado, 'CORREGIDORA' AS municipio,
    nullif(regexp_extract(label, '\d{4}'), '') AS ano_programa,
    canonical_address(calle, house_piece, unit_piece, colonia, codigo_postal) AS direccion_homologada,
    source_file, source_row, uploaded_at, born, enrolled, given_id,
    CASE WHEN regexp_full_match(given_id, '[A-Z]{4}\d{6}[HM][A-Z]{5}[A-Z\d]\d') THEN given_id END AS valid_id
FROM pieces
