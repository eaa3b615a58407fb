SELECT record_id, telefono, celular, correo FROM cleaned_rows
