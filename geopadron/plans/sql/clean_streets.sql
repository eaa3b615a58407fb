SELECT record_id, calle FROM cleaned_rows
