coalesce(isfinite($1 + $2) AND $1 BETWEEN -90 AND 90 AND $2 BETWEEN -180 AND 180, false)
