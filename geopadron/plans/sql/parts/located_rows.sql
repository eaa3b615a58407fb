SELECT cleaned_rows.*, lat AS latitud, lon AS longitud, zone_id AS seccion_electoral, zone_pos, status
FROM cleaned_rows JOIN located_addresses ON address = direccion_homologada
