SELECT count(*) AS total, count(latitud) AS geocoded, count(seccion_electoral) AS with_zone FROM located_rows
