WITH kept AS (
    SELECT * REPLACE (read_time(match_date)::DATE AS match_date),
           team_key(home_team) AS home_key, team_key(away_team) AS away_key
    FROM fallback_results
), exported AS (
    SELECT competition_id, match_date, home_key, away_key,
           list(DISTINCT home_goals || '-' || away_goals) AS scores
    FROM (SELECT *, team_key(home_team) AS home_key, team_key(away_team) AS away_key
          FROM season_matches)
    GROUP BY ALL
), judged AS (
    SELECT competition_id,
           CASE WHEN match_fault(k) IS NOT NULL THEN 'invalid'
                WHEN scores IS NULL THEN 'unconfirmed'
                WHEN len(scores) > 1 THEN 'ambiguous'
                WHEN scores[1] = home_goals || '-' || away_goals THEN 'confirmed'
                ELSE 'contradicted' END AS finding
    FROM kept k LEFT JOIN exported USING (competition_id, match_date, home_key, away_key)
)
SELECT competition_id, count(*) AS n_rows,
       count(*) FILTER (finding = 'invalid') AS invalid,
       count(*) FILTER (finding = 'confirmed') AS confirmed,
       count(*) FILTER (finding = 'contradicted') AS contradicted,
       count(*) FILTER (finding = 'ambiguous') AS ambiguous,
       count(*) FILTER (finding = 'unconfirmed') AS unconfirmed
FROM judged
GROUP BY competition_id
