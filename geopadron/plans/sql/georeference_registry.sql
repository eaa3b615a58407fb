SELECT cleaned_table.*, latitud, longitud, seccion_electoral FROM cleaned_table JOIN located_rows USING (record_id)
