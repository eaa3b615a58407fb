CASE WHEN $1 IN ('DOMICILIO CONOCIDO', 'SIN NOMBRE', 'SINNOMBRE', 'SIN CALLE', 'SN', 'S/N', 'NAN', 'NONE')
          OR regexp_full_match($1, '\d+') THEN ''
     WHEN length($1) > 50 AND regexp_matches($1, '^\D') THEN trim(regexp_extract($1, '^\D+'))
     ELSE $1 END
