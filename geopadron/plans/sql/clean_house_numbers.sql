SELECT record_id, num_ext, num_int FROM cleaned_rows
