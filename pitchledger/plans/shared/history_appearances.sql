-- Every history match from the view of each of its teams.
SELECT *, CASE sign(scored - conceded) WHEN 1 THEN 3 WHEN 0 THEN 1 ELSE 0 END AS earned
FROM (
    SELECT *, true AS at_home, home_team AS team, away_team AS opponent,
           home_goals AS scored, away_goals AS conceded
    FROM history_matches
    UNION ALL
    SELECT *, false, away_team, home_team, away_goals, home_goals FROM history_matches
)
