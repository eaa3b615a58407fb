WITH latest AS (
    SELECT * FROM cleaned_rows
    QUALIFY row_number() OVER (PARTITION BY source_file, source_row ORDER BY uploaded_at DESC, record_id DESC) = 1
)
SELECT record_id, first(record_id) OVER (enrolment ORDER BY uploaded_at, record_id) AS original_record_id,
    valid_id AS curp, nombre_programa, ano_programa, count(*) OVER enrolment AS group_size
FROM latest WHERE valid_id IS NOT NULL AND nombre_programa != '' AND ano_programa != ''
WINDOW enrolment AS (PARTITION BY valid_id, nombre_programa, ano_programa)
QUALIFY record_id != original_record_id
