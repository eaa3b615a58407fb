SELECT record_id,
    trim(regexp_replace(COLUMNS(* EXCLUDE (record_id, source_file, source_row, uploaded_at)),
                        '[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'), ' ') AS '\0'
FROM registry
