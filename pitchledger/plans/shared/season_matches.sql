-- Per fixture, the valid line of the latest export.
SELECT line_id, competition_id, match_date, home_team, away_team, home_goals, away_goals,
       (1 - sign(home_goals - away_goals))::DOUBLE AS label
FROM season_lines s
WHERE match_fault(s) IS NULL
QUALIFY row_number() OVER (
    PARTITION BY competition_id, match_date, home_team, away_team
    ORDER BY exported_at DESC, line_id DESC
) = 1
