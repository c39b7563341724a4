SELECT competition_id, home_goals, away_goals,
       count(*) AS played,
       played / sum(played) OVER competition AS share,
       (sum(played) OVER (PARTITION BY competition_id, home_goals) / sum(played) OVER competition)
           * (sum(played) OVER (PARTITION BY competition_id, away_goals)
              / sum(played) OVER competition)
           AS independent_share,
       rank() OVER (competition ORDER BY played DESC)::INTEGER AS place
FROM history_matches
GROUP BY competition_id, home_goals, away_goals
WINDOW competition AS (PARTITION BY competition_id)
