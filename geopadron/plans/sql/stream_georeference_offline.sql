SELECT record_id, direccion_homologada, lat AS latitud, lon AS longitud, zone_id AS seccion_electoral
FROM cleaned_rows JOIN matched_addresses ON address = direccion_homologada LEFT JOIN entry_zones USING (gaz_id)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY zone_pos) = 1
