-- levenshtein counts bytes, so the letters of each pair are first mapped to one byte each.
WITH known AS (
    SELECT team, count(*) AS weight, lower(trim(team, ' ')) AS folded
    FROM (SELECT unnest([home_team, away_team]) AS team FROM history_lines h
        WHERE match_fault(h) IS NULL)
    GROUP BY team
), unseen AS (
    SELECT team, count(*) AS mentions, lower(trim(team, ' ')) AS folded
    FROM (SELECT unnest([home_team, away_team]) AS team
        FROM (SELECT DISTINCT * FROM prediction_requests))
    ANTI JOIN known USING (team)
    WHERE team IS NOT NULL
    GROUP BY team
), paired AS (
    SELECT u.team, k.team AS suggestion, k.weight, u.folded AS a, k.folded AS b,
           array_to_string(list_distinct(string_split(a || b, '')), '') AS letters,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM unseen u JOIN known k
      ON length(k.folded) BETWEEN length(u.folded) - 2 AND length(u.folded) + 2
), nearest AS (
    SELECT team, suggestion,
           levenshtein(translate(a, letters, bytes), translate(b, letters, bytes))::INTEGER
               AS distance
    FROM paired
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY team ORDER BY distance, weight DESC, suggestion) = 1
)
SELECT team AS requested_name, mentions, suggestion, distance
FROM unseen LEFT JOIN nearest USING (team)
