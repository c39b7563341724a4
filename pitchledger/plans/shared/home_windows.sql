-- Home goals per ten minutes and team, and whether the final watermark has closed the window.
SELECT window_start, window_end, home_team AS team, sum(home_goals)::BIGINT AS total_goals,
       window_end <= (SELECT max(event_time) - INTERVAL 10 MINUTE FROM decoded_messages) AS closed
FROM decoded_messages
WHERE event_time IS NOT NULL
GROUP BY window_start, window_end, home_team
