SELECT * EXCLUDE (zone_id) FROM former_vertices
