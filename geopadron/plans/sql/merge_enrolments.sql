SELECT record_id, uploaded_at, cleaned_table.* EXCLUDE (record_id)
FROM cleaned_table JOIN registry USING (record_id)
WHERE id_persona != '' AND nombre_programa != '' AND ano_programa != ''
QUALIFY row_number() OVER (
    PARTITION BY id_persona, nombre_programa, ano_programa ORDER BY uploaded_at DESC, record_id DESC) = 1
