WITH numbered AS (
    SELECT nombre_programa, record_id,
        row_number() OVER (PARTITION BY nombre_programa ORDER BY source_file, uploaded_at, source_row, record_id) AS n
    FROM cleaned_rows
)
SELECT nombre_programa, ((n - 1) // 5000 + 1)::INTEGER AS file_no, count(*) AS data_rows,
    arg_min(record_id, n) AS first_record_id, arg_max(record_id, n) AS last_record_id
FROM numbered GROUP BY ALL
