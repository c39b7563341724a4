WITH timed AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, read_time(match_date)) AS window_start
    FROM season_export
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, nullif(home_team, '') AS team,
       count(*) AS results, sum(coalesce(home_goals, 0))::BIGINT AS total_goals
FROM timed
WHERE window_start IS NOT NULL
GROUP BY ALL
