SELECT codigo_postal, count(*) AS total, count(DISTINCT direccion_homologada) AS addresses, count(latitud) AS geocoded,
    count(seccion_electoral) AS with_zone, count(DISTINCT seccion_electoral) AS sections,
        with_zone / total AS zone_share
FROM located_rows GROUP BY codigo_postal
