WITH names AS (SELECT fecha_nacimiento, name, count(*) AS records FROM named_rows GROUP BY ALL)
SELECT fecha_nacimiento, a.name AS name_a, b.name AS name_b, levenshtein(a.name, b.name)::INTEGER AS distance,
    a.records AS records_a, b.records AS records_b
FROM names a JOIN names b USING (fecha_nacimiento) WHERE a.name < b.name AND distance <= 2
