SELECT record_id, lag(record_id) OVER versions AS previous_record_id, field,
    lag(value) OVER versions AS old_value, value AS new_value
FROM raw_cells WINDOW versions AS (PARTITION BY source_file, source_row, field ORDER BY uploaded_at, record_id)
QUALIFY previous_record_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
