SELECT record_id, direccion_homologada, latitud, longitud, seccion_electoral FROM located_rows
