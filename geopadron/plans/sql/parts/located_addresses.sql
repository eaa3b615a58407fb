SELECT * FROM resolved_addresses LEFT JOIN answer_zones USING (lat, lon)
