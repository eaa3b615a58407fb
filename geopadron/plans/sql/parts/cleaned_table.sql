SELECT * EXCLUDE (source_file, source_row, uploaded_at, born, enrolled, given_id, valid_id) FROM cleaned_rows
