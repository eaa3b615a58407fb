WITH hits AS (
    SELECT * FROM logged_calls WHERE status = 'found'
), nearest AS (
    SELECT reply_id, gaz_id, address AS nearest_address, great_circle(h.lat, h.lon, g.lat, g.lon) AS distance_m
    FROM hits h JOIN (SELECT * FROM gazetteer WHERE on_globe(lat, lon)) g
        ON g.lat >= h.lat - 0.002 AND g.lat <= h.lat + 0.002
    WHERE distance_m <= 200
    QUALIFY distance_m <= min(distance_m) OVER (PARTITION BY reply_id) + 1e-6
)
SELECT reply_id, gaz_id, nearest_address, distance_m FROM hits LEFT JOIN nearest USING (reply_id)
QUALIFY row_number() OVER (PARTITION BY reply_id ORDER BY gaz_id) = 1
