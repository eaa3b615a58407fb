WITH areas AS (
    SELECT record_id, codigo_postal, unnest(['street', 'neighbourhood']) AS kind,
        unnest([colonia || '/' || nullif(calle, ''), colonia]) AS area
    FROM cleaned_rows WHERE colonia != ''
), polls AS (
    SELECT kind, area, codigo_postal AS suggested_code, count(*) AS n, sum(n) OVER (PARTITION BY kind, area) AS total
    FROM areas WHERE codigo_postal != '' GROUP BY kind, area, codigo_postal
)
SELECT record_id, if(n IS NULL, 'none', kind) AS basis, suggested_code,
    coalesce(n, 0) AS votes, coalesce(total, 0)::BIGINT AS donors
FROM areas LEFT JOIN polls USING (kind, area) WHERE codigo_postal = ''
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY n IS NULL, kind DESC, n DESC, suggested_code) = 1
