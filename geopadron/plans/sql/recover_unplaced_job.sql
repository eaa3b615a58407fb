WITH unplaced AS (
    SELECT record_id, direccion_homologada AS address, codigo_postal, calle,
        try_cast(regexp_extract(num_ext, '^\d{1,9}$') AS BIGINT) AS house_number
    FROM located_rows WHERE seccion_electoral IS NULL
), points AS (
    SELECT record_id, 1 AS step, 'provider' AS origin, lat, lon FROM unplaced JOIN cascaded_addresses USING (address)
    UNION ALL SELECT record_id, 2, 'gazetteer', lat, lon FROM unplaced JOIN matched_addresses USING (address)
    UNION ALL SELECT record_id, 3, 'interpolated', lat, lon
        FROM unplaced JOIN interpolated_houses USING (codigo_postal, calle, house_number)
    UNION ALL SELECT record_id, 4, match_level, lat, lon FROM unplaced JOIN levelled_rows USING (record_id)
), sections AS (
    SELECT lat, lon, zone_id
    FROM (SELECT DISTINCT lat, lon FROM points) JOIN zone_edges ON lat >= least(y1, y2) AND lat <= greatest(y1, y2)
    GROUP BY lat, lon, zone_pos, zone_id HAVING encloses(lat, lon)
    QUALIFY zone_pos = min(zone_pos) OVER (PARTITION BY lat, lon)
), winners AS (
    SELECT * FROM points JOIN sections USING (lat, lon) WHERE zone_id IS NOT NULL
    QUALIFY step = min(step) OVER (PARTITION BY record_id)
)
SELECT unplaced.record_id, coalesce(origin, 'none') AS placed_by, lat AS latitud, lon AS longitud,
    zone_id AS seccion_electoral
FROM unplaced LEFT JOIN winners ON winners.record_id = unplaced.record_id AND address != 'CORREGIDORA, QUERETARO'
