WITH home AS (
    SELECT home_team, row_number() OVER (ORDER BY count(*) DESC, home_team) - 1 AS number
    FROM history_lines WHERE complete GROUP BY home_team
), away AS (
    SELECT away_team, row_number() OVER (ORDER BY count(*) DESC, away_team) - 1 AS number
    FROM history_lines WHERE complete GROUP BY away_team
), encoded AS (
    SELECT line_id,
           coalesce(home.number, (SELECT count(*) FROM home))::DOUBLE AS home_team_index,
           coalesce(away.number, (SELECT count(*) FROM away))::DOUBLE AS away_team_index,
           (home.number IS NULL)::INTEGER + (away.number IS NULL)::INTEGER AS unseen_sides,
           coalesce(1 - sign(home_goals::BIGINT - away_goals), 1)::DOUBLE AS label
    FROM season_lines LEFT JOIN home USING (home_team) LEFT JOIN away USING (away_team)
)
SELECT line_id, home_team_index, away_team_index, [home_team_index, away_team_index] AS features,
       unseen_sides, label
FROM encoded
