WITH merged AS (
    SELECT competition_id, match_date, home_team, away_team,
           coalesce(s.home_goals, h.home_goals) AS home_goals,
           coalesce(s.away_goals, h.away_goals) AS away_goals,
           CASE WHEN h.line_id IS NULL THEN 'inserted'
                WHEN s.home_goals <> h.home_goals OR s.away_goals <> h.away_goals THEN 'updated'
                ELSE 'kept' END AS merge_action
    FROM history_matches h
    FULL JOIN season_matches s USING (competition_id, match_date, home_team, away_team)
)
SELECT * EXCLUDE (merge_action),
       home_goals + away_goals AS total_goals,
       home_goals - away_goals AS goal_difference,
       ['away_win', 'draw', 'home_win'][sign(goal_difference) + 2] AS result,
       year(match_date)::INTEGER AS match_year,
       merge_action
FROM merged
