-- The finite decimal number in `text`, else null.
CASE WHEN regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
          AND isfinite(try_cast(text AS DOUBLE))
     THEN try_cast(text AS DOUBLE) END
