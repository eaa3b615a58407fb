SELECT cells_per_degree, floor(lon * cells_per_degree)::BIGINT AS cell_x,
    floor(lat * cells_per_degree)::BIGINT AS cell_y,
    count(*) AS records, count(DISTINCT id_persona) AS persons
FROM (SELECT id_persona, lat, lon, unnest([64, 256, 1024]) AS cells_per_degree
      FROM cleaned_rows JOIN resolved_addresses ON address = direccion_homologada
      WHERE status = 'found' AND address != 'CORREGIDORA, QUERETARO')
GROUP BY ALL
