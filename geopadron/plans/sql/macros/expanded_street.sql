trim(regexp_replace(regexp_replace(upper(coalesce($1, '')), $2, 'AVENIDA', 'g'), '\bC\b', '', 'g'))
