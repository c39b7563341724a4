WITH marked AS (
    SELECT *, received_at < TIMESTAMP '2026-01-01' AS in_first_run,
           max(event_time) FILTER (received_at < TIMESTAMP '2026-01-01') OVER ()
               - INTERVAL 10 MINUTE AS first_watermark,
           max(event_time) OVER () - INTERVAL 10 MINUTE AS second_watermark
    FROM decoded_messages
    WHERE event_time IS NOT NULL
), closing AS (
    SELECT *, CASE WHEN window_end <= first_watermark THEN 1
                   WHEN window_end <= second_watermark THEN 2 END AS closed_in
    FROM marked
)
SELECT window_start, window_end, home_team AS team, sum(home_goals)::BIGINT AS total_goals,
       closed_in
FROM closing
WHERE closed_in = 2 OR (closed_in = 1 AND in_first_run)
GROUP BY ALL
