SELECT competition_id, match_date, home_team, away_team,
       max(line_id) AS line_id,
       arg_max(home_goals, line_id) AS home_goals,
       arg_max(away_goals, line_id) AS away_goals,
       count(*) AS copies,
       count(DISTINCT (home_goals, away_goals)) AS score_versions
FROM history_lines h
WHERE match_fault(h) IS NULL
GROUP BY ALL
