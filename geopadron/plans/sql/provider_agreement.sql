WITH answers AS (SELECT * FROM latest_answers LEFT JOIN answer_zones USING (lat, lon))
SELECT query_text, a.provider AS provider_a, b.provider AS provider_b,
    great_circle(a.lat, a.lon, b.lat, b.lon) AS distance_m,
    a.zone_id AS section_a, b.zone_id AS section_b, coalesce(a.zone_id = b.zone_id, false) AS same_section
FROM answers a JOIN answers b USING (query_text) WHERE a.provider < b.provider
