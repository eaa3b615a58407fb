-- Every call that the runs would make for an address if all failed; asking ends at the first that does not.
WITH runs AS (
    SELECT DISTINCT year(uploaded_at) AS run FROM cleaned_rows
), arrivals AS (
    SELECT direccion_homologada AS address, min(year(uploaded_at)) AS first_run FROM cleaned_rows GROUP BY ALL
), possible AS (
    SELECT address, run, row_number() OVER (PARTITION BY address ORDER BY run) AS call_no
    FROM arrivals JOIN runs ON run >= first_run, range(3)
), replies AS (
    SELECT query_text, if(latency_ms > 10000, 'error', status) AS result, lat, lon,
        row_number() OVER (PARTITION BY query_text ORDER BY requested_at, reply_id) AS reply_no
    FROM logged_calls WHERE provider = 'alfa'
), endings AS (
    SELECT address, coalesce(result, 'miss') AS status, call_no::INTEGER AS calls, run::INTEGER AS asked_year,
        if(result = 'found', lat, NULL) AS latitud, if(result = 'found', lon, NULL) AS longitud
    FROM possible LEFT JOIN replies ON query_text = lower(address) AND reply_no = call_no
    QUALIFY row_number() OVER (
        PARTITION BY address ORDER BY status = 'error', if(status = 'error', -call_no, call_no)) = 1
)
SELECT record_id, direccion_homologada, status, calls, asked_year, latitud, longitud, zone_id AS seccion_electoral
FROM cleaned_rows JOIN endings ON address = direccion_homologada
LEFT JOIN answer_zones ON lat = latitud AND lon = longitud
