SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, event_time) + INTERVAL 10 MINUTE AS window_end,
       home_team AS team,
       sum(coalesce(home_goals, 0))::BIGINT AS total_goals
FROM history_lines
WHERE window_end <= (SELECT max(event_time) - INTERVAL 10 MINUTE FROM history_lines)
GROUP BY ALL
