-- Per fixture, the valid history line that landed last.
SELECT * EXCLUDE (event_time, complete),
       year(match_date)::INTEGER AS match_year,
       (year(match_date) - (month(match_date) < 8)::INTEGER)::INTEGER AS season_year,
       (1 - sign(home_goals - away_goals))::DOUBLE AS label
FROM history_lines h
WHERE match_fault(h) IS NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY competition_id, match_date, home_team, away_team)
