-- Snyder's footpoint series for transverse Mercator, and his iteration for the conic.
WITH polygons AS (
    SELECT former_pos, zone_id, coalesce(crs, 'EPSG:4326') AS crs,
        (generate_subscripts(geometry, 1) - 1)::INTEGER AS polygon_no, unnest(geometry) AS polygon
    FROM former_zones
), rings AS (
    SELECT * EXCLUDE (polygon), (generate_subscripts(polygon, 1) - 1)::INTEGER AS ring_no, unnest(polygon) AS ring
    FROM polygons
), vertices AS (
    SELECT * EXCLUDE (ring), (generate_subscripts(ring, 1) - 1)::INTEGER AS vertex_no, unnest(ring) AS xy,
        6378137::DOUBLE AS a, 0.00669438::DOUBLE AS e2, sqrt(e2) AS e, e2 / (1 - e2) AS ep2,
        (1 - sqrt(1 - e2)) / (1 + sqrt(1 - e2)) AS e1, [radians(17.5), radians(29.5), radians(12)] AS parallels
    FROM rings
), first_terms AS (
    SELECT *, xy[1] AS x, xy[2] AS y,
        y / 0.9996 / (a * (1 - e2 / 4 - 3 * e2 ^ 2 / 64 - 5 * e2 ^ 3 / 256)) AS mu,
        mu + (3 * e1 / 2 - 27 * e1 ^ 3 / 32) * sin(2 * mu) + 21 * e1 ^ 2 / 16 * sin(4 * mu)
           + 151 * e1 ^ 3 / 96 * sin(6 * mu) AS foot,
        [cos(p) / sqrt(1 - e2 * sin(p) ^ 2) FOR p IN parallels] AS ms,
        [tan(pi() / 4 - p / 2) / ((1 - e * sin(p)) / (1 + e * sin(p))) ^ (e / 2) FOR p IN parallels] AS ts
    FROM vertices
), terms AS (
    SELECT *, ep2 * cos(foot) ^ 2 AS c, tan(foot) ^ 2 AS tt, 1 - e2 * sin(foot) ^ 2 AS w,
        (x - 500000) * sqrt(w) / (a * 0.9996) AS d,
        ln(ms[1] / ms[2]) / ln(ts[1] / ts[2]) AS n, a * ms[1] / (n * ts[1] ^ n) AS af, af * ts[3] ^ n - y AS south,
        (sqrt((x - 2500000) ^ 2 + south ^ 2) / af) ^ (1 / n) AS t
    FROM first_terms
)
SELECT former_pos, zone_id, polygon_no, ring_no, vertex_no,
    CASE crs WHEN 'EPSG:4326' THEN x
        WHEN 'EPSG:3857' THEN degrees(x / a)
        WHEN 'EPSG:32614' THEN -99 + degrees((d - (1 + 2 * tt + c) * d ^ 3 / 6
            + (5 - 2 * c + 28 * tt - 3 * c ^ 2 + 8 * ep2 + 24 * tt ^ 2) * d ^ 5 / 120) / cos(foot))
        WHEN 'EPSG:6372' THEN -102 + degrees(atan2(x - 2500000, south) / n) END AS lon,
    CASE crs WHEN 'EPSG:4326' THEN y
        WHEN 'EPSG:3857' THEN degrees(pi() / 2 - 2 * atan(exp(-y / a)))
        WHEN 'EPSG:32614' THEN degrees(foot - tan(foot) * w / (1 - e2)
            * (d ^ 2 / 2 - (5 + 3 * tt + 10 * c - 4 * c ^ 2 - 9 * ep2) * d ^ 4 / 24))
        WHEN 'EPSG:6372' THEN degrees(list_reduce([0, 0, 0, 0, 0, 0, 0, 0]::DOUBLE[],
            lambda p, step: pi() / 2 - 2 * atan(t * ((1 - e * sin(p)) / (1 + e * sin(p))) ^ (e / 2)))) END AS lat
FROM terms
