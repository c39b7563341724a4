WITH names AS (
    SELECT unnest([home_team, away_team]) AS team FROM history_lines h WHERE match_fault(h) IS NULL
    UNION ALL
    SELECT unnest([home_team, away_team]) FROM season_lines s WHERE match_fault(s) IS NULL
), keyed AS (
    SELECT team, count(*) AS mentions, coalesce(array_to_string([
        word FOR word IN regexp_extract_all(lower(strip_accents(team)), '[\p{L}\p{Nd}]+')
        IF word NOT IN ('fc', 'ac', 'as', 'sc')
    ], ' '), '') AS name_key
    FROM names
    GROUP BY team
)
SELECT *, first_value(team) OVER (club ORDER BY mentions DESC, team) AS canonical_team,
       count(*) OVER club AS spellings
FROM keyed
WINDOW club AS (PARTITION BY name_key, if(name_key = '', team, NULL))
