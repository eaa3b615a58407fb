SELECT zone_pos, zone_id, polygon_no, generate_subscripts(polygon, 1) AS ring_no, unnest(polygon) AS ring
FROM (SELECT zone_pos, zone_id, generate_subscripts(geometry, 1) AS polygon_no, unnest(geometry) AS polygon FROM zones)
