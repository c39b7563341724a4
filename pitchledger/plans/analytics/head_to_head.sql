SELECT team AS team_a, opponent AS team_b,
       count(*) AS meetings,
       count(*) FILTER (earned = 3) AS a_wins,
       count(*) FILTER (earned = 1) AS draws,
       count(*) FILTER (earned = 0) AS b_wins,
       sum(scored)::BIGINT AS a_goals,
       sum(conceded)::BIGINT AS b_goals,
       max(match_date) AS last_date,
       last(CASE earned WHEN 3 THEN team WHEN 0 THEN opponent END ORDER BY match_date, line_id)
           AS last_winner
FROM history_appearances
WHERE team < opponent
GROUP BY team, opponent
