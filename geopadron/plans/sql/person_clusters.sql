WITH RECURSIVE identifiers AS (
    SELECT record_id, unnest(['n' || nullif(id_persona, ''), 'c' || valid_id, 'b' || n.fecha_nacimiento || name]) AS id
    FROM cleaned_rows LEFT JOIN named_rows n USING (record_id)
), to_first AS (
    SELECT DISTINCT record_id, min(record_id) OVER (PARTITION BY id) AS other FROM identifiers WHERE id IS NOT NULL
), links AS MATERIALIZED (
    SELECT record_id, other FROM to_first UNION SELECT other, record_id FROM to_first
), reached(record_id, origin) AS (
    SELECT record_id, record_id FROM registry
    WHERE record_id NOT IN (SELECT record_id FROM links WHERE other < record_id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (record_id) WHERE origin < other
)
SELECT record_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY record_id
