WITH distinct_results AS (
    SELECT DISTINCT competition_id, event_time, home_team, away_team, home_goals, away_goals
    FROM decoded_messages m
    WHERE match_fault(m) IS NULL
), windowed AS (
    SELECT *, time_bucket(INTERVAL 7 DAY, event_time, TIMESTAMP '1970-01-01')
                  - to_days(unnest([0, 7, 14, 21])) AS window_start
    FROM distinct_results
)
SELECT window_start, window_start + INTERVAL 28 DAY AS window_end, competition_id,
       count(*) AS results,
       sum(home_goals + away_goals)::BIGINT AS goals,
       count(*) FILTER (home_goals > away_goals) AS home_wins,
       avg(home_goals + away_goals) AS goals_per_result
FROM windowed
GROUP BY window_start, competition_id
