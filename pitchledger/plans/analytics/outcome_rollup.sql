SELECT (3 - grouping(district) - grouping(competition_id) - grouping(match_year))::INTEGER AS depth,
       district, competition_id, match_year,
       count(*) AS played,
       count(*) FILTER (label = 0) AS home_wins,
       count(*) FILTER (label = 1) AS draws,
       count(*) FILTER (label = 2) AS away_wins,
       sum(home_goals + away_goals)::BIGINT AS goals,
       avg(home_goals + away_goals) AS goals_per_match,
       avg(home_goals - away_goals) AS home_advantage
FROM history_matches LEFT JOIN competitions USING (competition_id)
GROUP BY ROLLUP (district, competition_id, match_year)
HAVING count(*) > 0
