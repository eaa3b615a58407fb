SELECT match_key, count(DISTINCT a.gaz_id) AS entries, min(a.gaz_id) AS used_gaz_id,
    max(great_circle(a.lat, a.lon, b.lat, b.lon)) AS spread_m
FROM keyed_entries a JOIN keyed_entries b USING (match_key)
WHERE match_key != '' GROUP BY match_key HAVING spread_m > 100
