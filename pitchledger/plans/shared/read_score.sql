-- A decimal number cut toward zero, if it fits 32 bits.
CASE WHEN regexp_full_match($column, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
     THEN try_cast(trunc(try_cast(trim($column, ' ') AS DOUBLE)) AS INTEGER)
END
