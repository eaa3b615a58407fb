WITH outside AS (
    SELECT *, cos(radians(lat)) AS shrink FROM gazetteer ANTI JOIN entry_zones USING (gaz_id) WHERE on_globe(lat, lon)
), nearest AS (
    SELECT gaz_id, zone_pos, zone_id, edge_distance(lat, lon, shrink) AS metres,
        min(metres) OVER (PARTITION BY gaz_id) AS shortest
    FROM outside JOIN zone_edges ON lat >= least(y1, y2) - 0.003 AND lat <= greatest(y1, y2) + 0.003
    WHERE metres <= 250 QUALIFY metres <= shortest + 0.001
)
SELECT gaz_id, zone_pos, zone_id, if(shortest < 0.001, 0, shortest) AS distance_m
FROM outside LEFT JOIN nearest USING (gaz_id)
QUALIFY row_number() OVER (PARTITION BY gaz_id ORDER BY zone_pos) = 1
