SELECT field, count(*) FILTER (outcome = 'absent') AS absent, count(*) FILTER (outcome = 'blanked') AS blanked,
    count(*) FILTER (outcome = 'unchanged') AS unchanged, count(*) FILTER (outcome = 'changed') AS changed
FROM cell_outcomes GROUP BY field
