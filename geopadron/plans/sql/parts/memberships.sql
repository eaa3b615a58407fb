SELECT DISTINCT id_persona, nombre_programa, ano_programa FROM cleaned_rows
WHERE id_persona != '' AND nombre_programa != '' AND ano_programa != ''
