CASE WHEN length(regexp_replace($1, '\P{Nd}', '', 'g')) = $2 THEN regexp_replace($1, '\P{Nd}', '', 'g') ELSE '' END
