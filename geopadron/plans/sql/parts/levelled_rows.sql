WITH keyed AS (
    SELECT record_id, lat, lon,
        nullif(upper(normalized(postal_code)), '') AS code, nullif(upper(normalized(street)), '') AS way,
        nullif(upper(normalized(house_number)), '') AS house, nullif(upper(normalized(neighbourhood)), '') AS area
    FROM (SELECT * FROM gazetteer WHERE on_globe(lat, lon)
          UNION ALL BY NAME
          SELECT record_id, codigo_postal AS postal_code, calle AS street, num_ext AS house_number,
              colonia AS neighbourhood
          FROM cleaned_rows)
), places AS (
    SELECT record_id, lat, lon, unnest([1, 2, 3, 4]) AS level,
        unnest([code || '/' || way || '/' || house, code || '/' || way, code || '/' || area, code]) AS place
    FROM keyed
), centres AS (
    SELECT level, place, count(*) AS size, median(lat) AS lat, median(lon) AS lon
    FROM places WHERE record_id IS NULL GROUP BY ALL
)
SELECT record_id, if(size IS NULL, 'none', ['house', 'street', 'neighbourhood', 'postal_code'][level]) AS match_level,
    coalesce(size, 0) AS entries, centres.lat, centres.lon
FROM places LEFT JOIN centres USING (level, place) WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY size IS NULL, level) = 1
