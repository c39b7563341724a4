SELECT * EXCLUDE (exported_at, repaired),
       ['away_win', 'draw', 'home_win'][sign(home_goals::BIGINT - away_goals) + 2] AS result,
       repaired
FROM season_lines
