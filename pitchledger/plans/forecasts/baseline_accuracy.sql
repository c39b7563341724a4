WITH past AS (
    SELECT * FROM history_matches WHERE match_date < DATE '2025-08-01'
), modes AS (
    SELECT home_team, label AS usual FROM past GROUP BY home_team, label
    QUALIFY row_number() OVER (PARTITION BY home_team ORDER BY count(*) DESC, label) = 1
), meetings AS (
    SELECT home_team, away_team, last(label ORDER BY match_date, line_id) AS latest
    FROM past GROUP BY ALL
), rules AS (
    SELECT unnest(['always_home', 'always_draw', 'home_team_mode', 'last_meeting']) AS baseline,
           unnest([1, 2, 3, 4]) AS rule_no
), guesses AS (
    SELECT label, unnest([1, 2, 3, 4]) AS rule_no, unnest([0, 1, usual, latest]) AS guess
    FROM season_matches
    LEFT JOIN modes USING (home_team) LEFT JOIN meetings USING (home_team, away_team)
    WHERE match_date >= DATE '2025-08-01'
)
SELECT baseline, count(label) AS tested,
       count(*) FILTER (coalesce(guess, 0) = label) AS correct,
       count(label) - count(guess) AS defaulted,
       correct / nullif(tested, 0) AS accuracy
FROM rules LEFT JOIN guesses USING (rule_no)
GROUP BY baseline
