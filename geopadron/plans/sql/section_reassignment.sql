WITH edges AS (
    SELECT former_pos, zone_id AS former_id, lon AS x1, lat AS y1,
        coalesce(lead(lon) OVER ring, first(lon) OVER ring) AS x2,
            coalesce(lead(lat) OVER ring, first(lat) OVER ring) AS y2
    FROM former_vertices WINDOW ring AS (PARTITION BY former_pos, polygon_no, ring_no ORDER BY vertex_no)
), formerly AS (
    SELECT address, former_pos, former_id
    FROM located_addresses JOIN edges ON lat >= least(y1, y2) AND lat <= greatest(y1, y2)
    GROUP BY address, former_pos, former_id HAVING encloses(lat, lon)
    QUALIFY former_pos = min(former_pos) OVER (PARTITION BY address)
)
SELECT address, records, former_id AS former_section, zone_id AS current_section,
    former_id IS DISTINCT FROM zone_id AS changed
FROM located_addresses LEFT JOIN formerly USING (address) WHERE status = 'found'
