WITH leads AS (
    SELECT record_id, gaz_id, lat, lon, sum(CASE same_place WHEN true THEN 1 WHEN false THEN -1 ELSE 0 END) AS margin
    FROM address_reviews JOIN gazetteer USING (gaz_id)
    WHERE on_globe(lat, lon)
    GROUP BY ALL
), moves AS (
    SELECT record_id, gaz_id, lat, lon, zone_id
    FROM leads LEFT JOIN entry_zones USING (gaz_id)
    WHERE margin > 0
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY margin DESC, gaz_id, zone_pos) = 1
)
SELECT record_id,
    CASE WHEN gaz_id IS NOT NULL THEN 'review' WHEN latitud IS NOT NULL THEN 'provider' ELSE 'none' END AS placed_by,
    gaz_id,
    coalesce(lat, r.latitud) AS latitud,
    coalesce(lon, r.longitud) AS longitud,
    if(gaz_id IS NULL, r.seccion_electoral, zone_id) AS seccion_electoral,
    r.seccion_electoral AS previous_section
FROM located_rows r LEFT JOIN moves USING (record_id)
