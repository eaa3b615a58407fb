-- An aggregate over the edges (x1, y1, x2, y2) of a shape: is the point (lat, lon) strictly inside?
NOT bool_or((x2 - x1) * ($1 - y1) = (y2 - y1) * ($2 - x1)
            AND $2 BETWEEN least(x1, x2) AND greatest(x1, x2) AND $1 BETWEEN least(y1, y2) AND greatest(y1, y2))
AND count(*) FILTER ((y1 > $1) != (y2 > $1) AND $2 < x1 + (x2 - x1) * ($1 - y1) / (y2 - y1)) % 2 = 1
