try_cast(nullif(CASE
    WHEN regexp_matches($1, '^\s*(\d\d/\d\d/)?0000') THEN ''
    WHEN regexp_full_match($1, '\s*\d\d/\d\d/\d{4}\s*')
        THEN regexp_replace($1, '\s*(\d+)/(\d+)/(\d+)\s*', '\3-\1-\2')
    ELSE regexp_extract($1, '^\s*(\d{4}-\d\d-\d\d)([ T]\d\d?:\d\d.*)?\s*$', 1)
END, '') AS DATE)
