WITH rings AS (
    SELECT zone_pos, zone_id, polygon_no, ring_no,
        abs(sum((sin(radians(y2)) - sin(radians(y1))) * radians(x1 + x2 - 2 * west))) / 2 * 6371 * 6371 AS area
    FROM (SELECT *, min(x1) OVER (PARTITION BY zone_pos) AS west FROM zone_edges) GROUP BY ALL
), areas AS (
    SELECT zone_pos, zone_id, sum(if(ring_no = 1, area, -area)) AS area_km2 FROM rings GROUP BY ALL
), counts AS (
    SELECT zone_pos, sum(records)::BIGINT AS n FROM located_addresses
    WHERE address != 'CORREGIDORA, QUERETARO' GROUP BY ALL
)
SELECT zone_pos, zone_id, area_km2, coalesce(n, 0) AS records, if(area_km2 > 0, records / area_km2, NULL) AS per_km2
FROM areas JOIN checked_zones USING (zone_pos) LEFT JOIN counts USING (zone_pos) WHERE sound
