WITH records AS (
    SELECT competition_id, season_year, team, count(*) AS played, sum(earned)::BIGINT AS points,
           sum(scored - conceded)::BIGINT AS goal_difference, sum(scored)::BIGINT AS goals_for
    FROM history_appearances GROUP BY ALL
), level_games AS (
    SELECT * FROM history_appearances JOIN records USING (competition_id, season_year, team)
    QUALIFY min(points) OVER (PARTITION BY line_id) = max(points) OVER (PARTITION BY line_id)
), among_level AS (
    SELECT competition_id, season_year, team,
           sum(earned) AS earned, sum(scored - conceded) AS margin
    FROM level_games GROUP BY ALL
)
SELECT competition_id, season_year, team, played, points,
       coalesce(earned, 0)::BIGINT AS tie_points,
       coalesce(margin, 0)::BIGINT AS tie_goal_difference,
       goal_difference, goals_for,
       rank() OVER (
           PARTITION BY competition_id, season_year
           ORDER BY points DESC, tie_points DESC, tie_goal_difference DESC,
                    goal_difference DESC, goals_for DESC
       )::INTEGER AS place
FROM records LEFT JOIN among_level USING (competition_id, season_year, team)
