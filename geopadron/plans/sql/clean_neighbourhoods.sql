SELECT record_id, colonia FROM cleaned_rows
