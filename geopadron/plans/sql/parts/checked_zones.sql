WITH crossed AS (
    SELECT a.zone_pos FROM zone_edges a JOIN zone_edges b USING (zone_pos)
    WHERE sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
        * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) < 0
      AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
        * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) < 0
), rings AS (
    SELECT zone_pos, sum(len(ring)) AS stored, bool_or(ring[1] != ring[-1]) AS any_open,
        bool_or(len(list_distinct(ring)) < 3) AS any_short
    FROM zone_rings GROUP BY zone_pos
)
SELECT zone_pos, coalesce(stored, 0)::INTEGER AS vertices,
    coalesce(zone_id, '') = '' AS missing_id,
    NOT missing_id AND count(*) OVER (PARTITION BY zone_id) > 1 AS repeated_id,
    vertices = 0 AS no_geometry, any_open IS TRUE AS open_ring, any_short IS TRUE AS short_ring,
    crosses IS TRUE AS self_crossing,
    NOT (no_geometry OR short_ring OR self_crossing) AS sound
FROM zones LEFT JOIN rings USING (zone_pos)
LEFT JOIN (SELECT DISTINCT zone_pos, true AS crosses FROM crossed) USING (zone_pos)
