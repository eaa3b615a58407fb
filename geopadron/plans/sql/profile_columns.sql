WITH commonest AS (
    SELECT field, value AS top_value, count(*) AS n FROM raw_cells WHERE value IS NOT NULL GROUP BY field, value
    QUALIFY row_number() OVER (PARTITION BY field ORDER BY n DESC, value) = 1
)
SELECT field, count(*) - count(value) AS null_cells, count(value) FILTER (stripped(value) = '') AS blank_cells,
    count(DISTINCT value) AS distinct_values,
        count(*) FILTER (regexp_matches(value, '[^\x00-\x7f]')) AS non_ascii_cells,
    max(length(value))::INTEGER AS max_length, top_value, coalesce(n, 0) AS top_count
FROM raw_cells LEFT JOIN commonest USING (field) GROUP BY field, top_value, n
