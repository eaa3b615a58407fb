SELECT id_persona,
    latest_usable(nombre_completo) AS nombre_completo,
    latest_usable(fecha_nacimiento) AS fecha_nacimiento,
    latest_usable(telefono) AS telefono,
    latest_usable(celular) AS celular,
    latest_usable(correo) AS correo,
    latest_usable(direccion_homologada) AS direccion_homologada,
    count(*) AS records, min(uploaded_at) AS first_upload, max(uploaded_at) AS last_upload
FROM cleaned_rows WHERE id_persona IS NOT NULL GROUP BY id_persona
