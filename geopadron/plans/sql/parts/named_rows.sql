SELECT record_id, fecha_nacimiento, upper(nombre_completo) AS name FROM cleaned_rows
WHERE fecha_nacimiento IS NOT NULL AND nombres_de_pila != '' AND ap_paterno != '' AND ap_materno != ''
