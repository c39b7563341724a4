SELECT line_id, competition_id, match_date, home_team, away_team, home_goals, away_goals,
       try_cast(home_goals::BIGINT + away_goals AS INTEGER) AS total_goals,
       try_cast(home_goals::BIGINT - away_goals AS INTEGER) AS goal_difference,
       CASE WHEN home_goals > away_goals THEN 'home_win'
            WHEN home_goals < away_goals THEN 'away_win' ELSE 'draw' END AS result,
       year(match_date)::INTEGER AS match_year
FROM history_lines
WHERE complete
