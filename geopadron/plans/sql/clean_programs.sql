SELECT record_id, nombre_programa, ano_programa FROM cleaned_rows
