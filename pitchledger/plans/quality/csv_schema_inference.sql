WITH named AS (
    SELECT file_id, generate_subscripts(header, 1)::INTEGER AS column_no,
           unnest(header) AS column_name
    FROM file_lines WHERE line_no = 1 AND line <> ''
), cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell
    FROM file_lines WHERE line_no > 1 AND well_formed
), judged AS (
    SELECT file_id, column_no, count(*) AS filled,
           CASE WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')
                    AND try_cast(cell AS INTEGER) IS NOT NULL)
                    THEN 'int'
                WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')
                    AND try_cast(cell AS BIGINT) IS NOT NULL)
                    THEN 'bigint'
                WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                    THEN 'double'
                WHEN bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d')
                    AND read_time(cell) IS NOT NULL)
                    THEN 'date'
           END AS found
    FROM cells WHERE cell <> ''
    GROUP BY file_id, column_no
)
SELECT named.*, coalesce(found, 'string') AS inferred_type, coalesce(filled, 0) AS filled
FROM named LEFT JOIN judged USING (file_id, column_no)
