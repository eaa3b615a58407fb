SELECT record_id, source_file, source_row, uploaded_at, field, value
FROM registry UNPIVOT INCLUDE NULLS (
    value FOR field IN (COLUMNS(* EXCLUDE (record_id, source_file, source_row, uploaded_at))))
