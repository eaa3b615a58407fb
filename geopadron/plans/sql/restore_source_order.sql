SELECT record_id, row_number() OVER (ORDER BY source_file, uploaded_at, source_row, record_id) AS line_no,
    source_file, source_row, seccion_electoral
FROM located_rows
