SELECT competition_id, season_year, team,
       count(*) AS played,
       count(*) FILTER (earned = 3) AS won,
       count(*) FILTER (earned = 1) AS drawn,
       count(*) FILTER (earned = 0) AS lost,
       sum(scored)::BIGINT AS goals_for,
       sum(conceded)::BIGINT AS goals_against,
       goals_for - goals_against AS goal_difference,
       sum(earned)::BIGINT AS points,
       rank() OVER (
           PARTITION BY competition_id, season_year
           ORDER BY points DESC, goal_difference DESC, goals_for DESC
       )::INTEGER AS place
FROM history_appearances
GROUP BY competition_id, season_year, team
