SELECT DISTINCT competition_id, event_time, home_team, away_team, home_goals, away_goals
FROM decoded_messages m
WHERE match_fault(m) IS NULL
