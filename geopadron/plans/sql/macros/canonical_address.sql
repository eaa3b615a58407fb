-- From street, house, unit, neighbourhood and postal code.
concat_ws(', ',
    CASE WHEN $1 NOT IN ('', 'NAN') THEN concat_ws(', ', $1, nullif($2, ''), 'INT.' || nullif($3, ''), nullif($4, ''))
         WHEN $4 != '' THEN concat_ws(', ', $4, nullif($2, ''), 'INT.' || nullif($3, '')) END,
    nullif($5, ''), 'CORREGIDORA', 'QUERETARO')
