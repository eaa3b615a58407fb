SELECT record_id, nombres_de_pila, ap_paterno, ap_materno, nombre_completo, calle_text, colonia_text, programa_text
FROM plain_rows
