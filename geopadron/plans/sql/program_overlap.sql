WITH sized AS (SELECT *, count(*) OVER (PARTITION BY nombre_programa, ano_programa) AS persons FROM memberships)
SELECT ano_programa, a.nombre_programa AS program_a, b.nombre_programa AS program_b, count(*) AS shared_persons,
    a.persons AS persons_a, b.persons AS persons_b, count(*) / (a.persons + b.persons - count(*)) AS overlap
FROM sized a JOIN sized b USING (id_persona, ano_programa) WHERE a.nombre_programa < b.nombre_programa
GROUP BY ano_programa, program_a, program_b, a.persons, b.persons
