SELECT record_id, uploaded_at, cleaned_table.* EXCLUDE (record_id) FROM cleaned_table JOIN registry USING (record_id)
