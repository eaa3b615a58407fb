SELECT zone_pos, zone_id, polygon_no, ring_no, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
FROM (SELECT * EXCLUDE (ring), unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM zone_rings)
