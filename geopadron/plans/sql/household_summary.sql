SELECT direccion_homologada AS address, count(*) AS records, count(DISTINCT id_persona) AS persons,
    count(DISTINCT id_persona) FILTER (id_parentesco = 'BENEFICIARIO') AS beneficiaries,
    persons - beneficiaries AS dependants, count(DISTINCT nullif(nombre_programa, '')) AS programs,
    min(enrolled) AS first_enrolled, max(enrolled) AS last_enrolled
FROM cleaned_rows WHERE calle != '' AND num_ext != '' GROUP BY address
