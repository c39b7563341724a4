SELECT message_id, competition_id, competition_name, tier, match_date, home_team, away_team,
       home_goals, away_goals,
       home_goals + away_goals AS total_goals,
       home_goals - away_goals AS goal_difference,
       ['away_win', 'draw', 'home_win'][sign(goal_difference) + 2] AS result,
       year(match_date)::INTEGER AS match_year
FROM decoded_messages m LEFT JOIN competitions USING (competition_id)
WHERE match_fault(m) IS NULL
