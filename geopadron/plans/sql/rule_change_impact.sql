WITH prepared AS (
    SELECT c.*, '\bAV\b' AS avenue, expanded_street(calle_text, avenue) AS street,
        regexp_replace(regexp_replace(programa_text, '^Z([A-Z])', '\1'), '\d{4}', '', 'g') AS label,
        stripped(num_ext) AS house, stripped(num_int) AS unit
    FROM cleaned_rows c JOIN plain_rows USING (record_id)
), relaxed AS (
    SELECT *, tidy_street(street) AS new_street,
        regexp_replace(squished(label), '^(CALENTADOR SOLAR CORREGIDORA) 2$', '\1') AS new_program
    FROM prepared
), compared AS (
    SELECT record_id, unnest(['nombre_programa', 'calle', 'direccion_homologada']) AS field,
        unnest([nombre_programa, calle, direccion_homologada]) AS old_value,
        unnest([new_program, new_street,
            canonical_address(new_street, house, unit, colonia, codigo_postal)]) AS new_value
    FROM relaxed
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
