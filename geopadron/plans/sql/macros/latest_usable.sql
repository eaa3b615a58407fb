arg_max($1, (uploaded_at, record_id)) FILTER (trim($1) NOT IN ('', 'CORREGIDORA, QUERETARO'))
