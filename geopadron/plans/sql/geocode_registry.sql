SELECT record_id, direccion_homologada, lat AS latitud, lon AS longitud
FROM cleaned_rows JOIN matched_addresses ON address = direccion_homologada
