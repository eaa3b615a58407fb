SELECT gaz_id, zone_pos, zone_id
FROM gazetteer JOIN zone_edges ON lat >= least(y1, y2) AND lat <= greatest(y1, y2)
WHERE on_globe(lat, lon)
GROUP BY gaz_id, zone_pos, zone_id HAVING encloses(lat, lon)
