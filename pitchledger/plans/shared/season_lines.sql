-- Every export line, typed, with the away columns of swapped exports exchanged.
WITH judged AS (
    SELECT *, avg((
        read_score(away_team) IS NOT NULL AND away_goals IS NOT NULL
            AND read_score(away_goals) IS NULL
    )::INTEGER) OVER (PARTITION BY export_id) > 0.5 AS repaired
    FROM season_results
), exchanged AS (
    SELECT *, if(repaired, away_goals, away_team) AS away_name,
           if(repaired, away_team, away_goals) AS away_score
    FROM judged
)
SELECT line_id, export_id, competition_id, exported_at, season,
       read_time(match_date)::DATE AS match_date,
       home_team, away_name AS away_team,
       read_score(home_goals) AS home_goals,
       read_score(away_score) AS away_goals,
       repaired
FROM exchanged
