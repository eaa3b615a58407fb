WITH typed AS (
    SELECT (row_number() OVER (ORDER BY source_file, uploaded_at, source_row, record_id))::INTEGER AS line_no,
        record_id, COLUMNS(* EXCLUDE (record_id, source_file, source_row, uploaded_at)) AS 'raw_\0'
    FROM registry
)
SELECT * FROM typed JOIN cleaned_table USING (record_id) WHERE line_no <= 10
