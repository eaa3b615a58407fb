SELECT gaz_id, zone_pos, zone_id AS seccion_electoral FROM gazetteer LEFT JOIN entry_zones USING (gaz_id)
QUALIFY row_number() OVER (PARTITION BY gaz_id ORDER BY zone_pos) = 1
