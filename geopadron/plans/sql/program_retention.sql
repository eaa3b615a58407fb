WITH years AS (
    SELECT nombre_programa, ano_programa::INTEGER AS program_year,
        list(program_year) OVER (PARTITION BY id_persona, nombre_programa) AS all_years
    FROM memberships
)
SELECT nombre_programa, program_year, count(*) AS persons,
    count(*) FILTER (program_year = list_min(all_years)) AS newcomers,
    count(*) FILTER (list_contains(all_years, program_year - 1)) AS continuing,
    persons - newcomers - continuing AS rejoined,
    count(*) FILTER (NOT list_contains(all_years, program_year + 1)) AS leavers
FROM years GROUP BY nombre_programa, program_year
