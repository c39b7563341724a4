SELECT competition_id, match_date, home_team, away_team,
       CASE WHEN s.line_id IS NULL THEN 'feed_only'
            WHEN f.message_id IS NULL THEN 'export_only' ELSE 'score_differs' END AS finding,
       f.home_goals AS feed_home_goals, f.away_goals AS feed_away_goals,
       s.home_goals AS export_home_goals, s.away_goals AS export_away_goals
FROM feed_matches f
FULL JOIN season_matches s USING (competition_id, match_date, home_team, away_team)
WHERE f.home_goals IS DISTINCT FROM s.home_goals OR f.away_goals IS DISTINCT FROM s.away_goals
