WITH distances AS (
    SELECT address, zone_pos, homes.zone_id, records, min(edge_distance(lat, lon, shrink)) AS least
    FROM (SELECT *, cos(radians(lat)) AS shrink FROM located_addresses) homes JOIN zone_edges USING (zone_pos)
    GROUP BY ALL
)
SELECT address, zone_pos, zone_id AS seccion_electoral, if(least < 0.001, 0, least) AS distance_m, records
FROM distances WHERE least < 25
