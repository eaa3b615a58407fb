CASE WHEN regexp_matches($1, '\p{Nd}\.\p{Nd}') OR NOT regexp_matches($1, '\p{Nd}') OR replace($1, '.', '') = '0'
     THEN '' ELSE replace($1, '.', '') END
