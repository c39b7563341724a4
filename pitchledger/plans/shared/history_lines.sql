-- Every history line, typed.
SELECT line_id, competition_id,
       read_time(match_date) AS event_time,
       read_time(match_date)::DATE AS match_date,
       home_team, away_team,
       read_score(home_goals) AS home_goals,
       read_score(away_goals) AS away_goals,
       (h.match_date || home_team || away_team || h.home_goals || h.away_goals) IS NOT NULL
           AS complete
FROM match_history h
