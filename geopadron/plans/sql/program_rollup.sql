SELECT (3 - bit_count(grouping(nombre_programa, ano_programa, id_parentesco)))::INTEGER AS depth,
    nombre_programa, ano_programa, id_parentesco, count(*) AS records, count(DISTINCT id_persona) AS persons,
    count(*) FILTER (telefono != '' OR celular != '' OR correo != '') AS reachable
FROM cleaned_rows GROUP BY ROLLUP (nombre_programa, ano_programa, id_parentesco)
