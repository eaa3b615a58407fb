-- The first zone around each point that some provider returned.
SELECT lat, lon, zone_pos, zone_id
FROM (SELECT DISTINCT lat, lon FROM logged_calls WHERE status = 'found')
JOIN zone_edges ON lat >= least(y1, y2) AND lat <= greatest(y1, y2)
GROUP BY lat, lon, zone_pos, zone_id HAVING encloses(lat, lon)
QUALIFY zone_pos = min(zone_pos) OVER (PARTITION BY lat, lon)
