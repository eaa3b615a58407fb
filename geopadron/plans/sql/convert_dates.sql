SELECT record_id, fecha_nacimiento, fecha_registro FROM cleaned_rows
