-- A name without case, accents, punctuation and club abbreviations; itself if nothing remains.
coalesce(nullif(array_to_string([
    word FOR word IN regexp_extract_all(lower(strip_accents($column)), '[\p{L}\p{Nd}]+')
    IF word NOT IN ('fc', 'ac', 'as', 'sc')
], ' '), ''), $column)
