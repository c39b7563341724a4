-- Every line of every file, with its fields and its file's header; both null if badly quoted.
WITH lines AS (
    SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INTEGER AS line_no
    FROM (
        SELECT file_id, string_split_regex(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n')
            AS parts
        FROM result_files
    )
), split AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
    FROM lines
)
SELECT l.*, [lower(trim(name, ' ')) FOR name IN h.fields] AS header,
       coalesce(len(l.fields) = len(h.fields), false) AS well_formed
FROM split l JOIN split h ON h.file_id = l.file_id AND h.line_no = 1
