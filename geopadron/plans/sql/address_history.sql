WITH dated AS (
    SELECT id_persona, enrolled, record_id, direccion_homologada AS address,
        address IS DISTINCT FROM lag(address) OVER (PARTITION BY id_persona ORDER BY enrolled, record_id) AS moved
    FROM cleaned_rows
    WHERE id_persona IS NOT NULL AND enrolled IS NOT NULL AND direccion_homologada != 'CORREGIDORA, QUERETARO'
), stays AS (
    SELECT *, (sum(moved::INTEGER) OVER (PARTITION BY id_persona ORDER BY enrolled, record_id))::INTEGER AS stay_no
    FROM dated
)
SELECT id_persona, stay_no, address, min(enrolled) AS valid_from,
    lead(min(enrolled)) OVER (PARTITION BY id_persona ORDER BY stay_no) AS valid_to, count(*) AS records
FROM stays GROUP BY id_persona, stay_no, address
