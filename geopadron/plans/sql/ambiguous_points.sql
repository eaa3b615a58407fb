SELECT *, (row_number() OVER (PARTITION BY gaz_id ORDER BY zone_pos))::INTEGER AS match_rank,
    (count(*) OVER (PARTITION BY gaz_id))::INTEGER AS matches
FROM entry_zones QUALIFY matches > 1
