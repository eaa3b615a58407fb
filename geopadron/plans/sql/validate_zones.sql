SELECT * FROM checked_zones
