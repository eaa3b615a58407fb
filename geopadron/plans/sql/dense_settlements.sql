WITH RECURSIVE homes AS (
    SELECT address, lat, lon, row_number() OVER (ORDER BY address) AS id FROM resolved_addresses
    WHERE status = 'found' AND address != 'CORREGIDORA, QUERETARO'
), near AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM homes a JOIN homes b ON b.lat >= a.lat - 0.0005 AND b.lat <= a.lat + 0.0005
    WHERE great_circle(a.lat, a.lon, b.lat, b.lon) <= 50
), cores AS MATERIALIZED (
    SELECT id FROM near GROUP BY id HAVING count(*) >= 8
), to_cores AS MATERIALIZED (
    SELECT near.* FROM near JOIN cores ON cores.id = other
), reached(id, origin) AS (
    SELECT id, id FROM to_cores GROUP BY id HAVING id = min(other)
    UNION
    SELECT to_cores.id, origin FROM reached JOIN to_cores ON other = reached.id
), named AS (
    SELECT reached.id, min(address) AS settlement FROM reached JOIN homes ON homes.id = origin GROUP BY ALL
)
SELECT address,
    CASE WHEN id IN (SELECT id FROM cores) THEN 'core' WHEN settlement IS NULL THEN 'noise' ELSE 'edge' END AS kind,
    settlement
FROM homes LEFT JOIN named USING (id)
