WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS length FROM worded WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT is_item, id, length, unnest(generate_series(1, len(words) - length + 1)) AS start,
        unnest([
            array_to_string(words[i:i + length - 1], ' ')
            FOR i IN generate_series(1, len(words) - length + 1)]) AS stretch
    FROM worded JOIN lengths ON NOT is_item OR length = least(len(words), 10)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.length)) AS word
    FROM stretches doc JOIN stretches item USING (stretch)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
