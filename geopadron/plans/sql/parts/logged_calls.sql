SELECT DISTINCT *,
    CASE WHEN outcome = 'found' AND on_globe(lat, lon) THEN 'found'
         WHEN outcome IN ('found', 'not_found') THEN 'miss' ELSE 'error' END AS status
FROM geocoder_replies
