SELECT *,
    normalized(nombre) AS nombres_de_pila,
    normalized(apellidopaterno) AS ap_paterno,
    normalized(apellidomaterno) AS ap_materno,
    ap_paterno || ' ' || ap_materno || ' ' || nombres_de_pila AS nombre_completo,
    normalized(calle) AS calle_text,
    normalized(colonia) AS colonia_text,
    normalized(nombre_1) AS programa_text
FROM registry
