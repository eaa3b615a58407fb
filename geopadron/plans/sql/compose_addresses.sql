SELECT record_id, municipio, estado, direccion_homologada FROM cleaned_rows
