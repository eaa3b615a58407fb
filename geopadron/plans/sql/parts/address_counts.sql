SELECT direccion_homologada AS address, count(*) AS records FROM cleaned_rows GROUP BY ALL
