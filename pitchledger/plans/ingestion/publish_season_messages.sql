WITH cleaned AS (
    SELECT line_id, match_date, season, home_team, away_team,
           coalesce(read_score(home_goals), 0) AS home_goals,
           coalesce(read_score(away_goals), 0) AS away_goals
    FROM season_results
)
SELECT line_id,
       json_object('date', match_date, 'season', season, 'home_team', home_team,
                   'away_team', away_team, 'home_goals', home_goals,
                   'away_goals', away_goals)::VARCHAR AS message,
       * EXCLUDE (line_id)
FROM cleaned
