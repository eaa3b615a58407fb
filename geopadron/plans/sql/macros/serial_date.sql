CASE WHEN regexp_full_match($1, '[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*')
          AND try_cast($1 AS DOUBLE) BETWEEN -81182 AND 132320
     THEN DATE '1899-12-30' + floor(try_cast($1 AS DOUBLE))::INTEGER END
