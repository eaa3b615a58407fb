SELECT record_id, codigo_postal, id_parentesco FROM cleaned_rows
