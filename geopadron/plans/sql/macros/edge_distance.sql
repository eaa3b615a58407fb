-- Metres from (lat, lon) to the edge (x1, y1, x2, y2); the third argument is the cosine of the latitude.
111195 * CASE
    WHEN ($2 - x1) * (x2 - x1) * $3 * $3 + ($1 - y1) * (y2 - y1) <= 0
        THEN sqrt(pow(($2 - x1) * $3, 2) + pow($1 - y1, 2))
    WHEN ($2 - x2) * (x2 - x1) * $3 * $3 + ($1 - y2) * (y2 - y1) >= 0
        THEN sqrt(pow(($2 - x2) * $3, 2) + pow($1 - y2, 2))
    ELSE abs((x2 - x1) * ($1 - y1) - (y2 - y1) * ($2 - x1)) * $3 / sqrt(pow((x2 - x1) * $3, 2) + pow(y2 - y1, 2)) END
