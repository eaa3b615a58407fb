SELECT field, (row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, raw_value))::INTEGER AS value_rank,
    raw_value, count(*) AS records
FROM cell_outcomes WHERE outcome = 'blanked' GROUP BY field, raw_value QUALIFY value_rank <= 20
