SELECT seccion_electoral, nombre_programa, ano_programa, count(*) AS records,
    count(*) FILTER (id_parentesco = 'BENEFICIARIO') AS beneficiaries,
    count(*) FILTER (id_parentesco = 'DEPENDIENTE') AS dependants,
    count(DISTINCT id_persona) AS persons,
    count(*) FILTER (direccion_homologada = 'CORREGIDORA, QUERETARO') AS bare_records
FROM located_rows GROUP BY ALL
