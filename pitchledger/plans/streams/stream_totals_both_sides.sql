WITH sides AS (
    SELECT window_start, window_end,
           unnest([home_team, away_team]) AS team,
           unnest([home_goals, away_goals]) AS scored,
           unnest([away_goals, home_goals]) AS conceded
    FROM decoded_messages
    WHERE event_time IS NOT NULL
)
SELECT window_start, window_end, team, count(*) AS entries,
       sum(scored)::BIGINT AS total_goals, sum(conceded)::BIGINT AS goals_conceded
FROM sides
GROUP BY ALL
