-- Every card of every successful fetch, found by tracking how deeply the divs are nested.
-- Of the named entities, only those in the map below are decoded.
WITH tokens AS (
    SELECT page_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS pos
    FROM (
        SELECT page_id, regexp_extract_all(
            regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>',
                           '', 'g'),
            '<[^>]*>?|&#?\w+;|&|[^<&]+'
        ) AS parts
        FROM result_pages WHERE http_status < 400
    )
), described AS (
    SELECT page_id, pos,
           lower(regexp_extract(token, '^<(/?\w+)', 1)) AS tag,
           string_split_regex(regexp_extract(token, '(?i)^<.*\sclass=["'']([^"'']*)', 1), '\s+')
               AS classes,
           CASE WHEN token LIKE '<%' THEN ''
                WHEN token LIKE '&#%' THEN chr(('0' || token[3:-2])::INTEGER)
                ELSE coalesce(MAP {
                    '&amp;': '&', '&quot;': '"', '&apos;': '''', '&lt;': '<', '&gt;': '>',
                    '&nbsp;': chr(160), '&Eacute;': 'É', '&eacute;': 'é', '&ntilde;': 'ñ',
                    '&uuml;': 'ü'
                }[token], token)
           END AS shown
    FROM tokens
), numbered AS (
    SELECT *, sum((tag = 'a' AND list_contains(classes, 'game_link'))::INTEGER) OVER so_far
        AS card_no,
           sum(CASE tag WHEN 'div' THEN 1 WHEN '/div' THEN -1 ELSE 0 END) OVER so_far AS depth
    FROM described
    WINDOW so_far AS (PARTITION BY page_id ORDER BY pos)
), inside AS (
    SELECT * FROM numbered WHERE card_no > 0
    QUALIFY NOT bool_or(tag = '/a') OVER (PARTITION BY page_id, card_no ORDER BY pos)
), spans AS (
    SELECT o.page_id, o.card_no, o.classes, o.pos AS opens,
           coalesce(min(t.pos) FILTER (t.pos > o.pos AND t.depth < o.depth), max(t.pos)) AS closes
    FROM inside o JOIN inside t USING (page_id, card_no)
    WHERE o.tag = 'div'
    GROUP BY ALL
), divs AS (
    SELECT page_id, card_no, s.classes, opens, closes,
           regexp_replace(string_agg(shown, '' ORDER BY pos), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
               AS shown
    FROM spans s JOIN inside USING (page_id, card_no)
    WHERE pos BETWEEN opens AND closes
    GROUP BY page_id, card_no, s.classes, opens, closes
), placed AS (
    SELECT *,
           opens > min(opens) FILTER (list_contains(classes, 'ht')) OVER card
               AND opens <= arg_min(closes, opens) FILTER (list_contains(classes, 'ht')) OVER card
                   AS home,
           opens > min(opens) FILTER (list_contains(classes, 'at')) OVER card
               AND opens <= arg_min(closes, opens) FILTER (list_contains(classes, 'at')) OVER card
                   AS away
    FROM divs
    WINDOW card AS (PARTITION BY page_id, card_no)
), fields AS (
    SELECT page_id, card_no::INTEGER AS card_no,
           arg_min(shown, opens) FILTER (list_contains(classes, 'status')) AS status_text,
           arg_min(shown, opens) FILTER (home AND list_contains(classes, 'name')) AS home_team,
           arg_min(shown, opens) FILTER (away AND list_contains(classes, 'name')) AS away_team,
           arg_min(shown, opens) FILTER (home AND list_contains(classes, 'gls')) AS home_score,
           arg_min(shown, opens) FILTER (away AND list_contains(classes, 'gls')) AS away_score
    FROM (SELECT DISTINCT page_id, card_no FROM inside) LEFT JOIN placed USING (page_id, card_no)
    GROUP BY ALL
), dated AS (
    SELECT *, regexp_extract(status_text, '^(\d\d?)\.(\d\d?)[\s\p{Z}]*(?:,|$)', ['d', 'm']) AS parts
    FROM fields
)
SELECT dated.* EXCLUDE (parts), competition_id, url,
       make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       lpad(nullif(parts.d, ''), 2, '0') || '.' || lpad(parts.m, 2, '0')
           || if(try_cast(parts.m AS INTEGER) >= 8, '.2025', '.2026') AS match_date,
       try_cast(home_score AS INTEGER) AS home_goals,
       try_cast(away_score AS INTEGER) AS away_goals,
       CASE WHEN (status_text || home_team || away_team || home_score || away_score) IS NULL
                THEN 'incomplete'
            WHEN match_date IS NULL THEN 'no_date'
            WHEN regexp_full_match(home_score || ':' || away_score, '\d{1,9}:\d{1,9}') THEN 'played'
            ELSE 'no_score'
       END AS verdict
FROM dated JOIN result_pages USING (page_id)
