WITH listed AS (
    SELECT *, normalized(street) AS plain, '\bAV?\b' AS avenue, expanded_street(plain, avenue) AS way
    FROM gazetteer WHERE on_globe(lat, lon) AND regexp_full_match(house_number, '\d{1,9}')
), known AS (
    SELECT postal_code AS codigo_postal, tidy_street(way) AS calle, house_number::BIGINT AS number,
        arg_min(lat, gaz_id) AS lat, arg_min(lon, gaz_id) AS lon
    FROM listed GROUP BY ALL
), gaps AS (
    SELECT codigo_postal, calle, known AS low, lead(known)
        OVER (PARTITION BY codigo_postal, calle ORDER BY number) AS high
    FROM known
), wanted AS (
    SELECT DISTINCT codigo_postal, calle, num_ext::BIGINT AS house_number FROM cleaned_rows
    WHERE codigo_postal != '' AND calle != '' AND regexp_full_match(num_ext, '\d{1,9}')
)
SELECT codigo_postal, calle, house_number, low.number AS lower_number, high.number AS upper_number,
    low.lat + (high.lat - low.lat) * (house_number - low.number) / (high.number - low.number) AS lat,
    low.lon + (high.lon - low.lon) * (house_number - low.number) / (high.number - low.number) AS lon
FROM wanted JOIN gaps USING (codigo_postal, calle) WHERE low.number < house_number AND house_number < high.number
