WITH marked AS (
    SELECT *, received_at >= TIMESTAMP '2026-01-01' AND coalesce(
               window_end + INTERVAL 10 MINUTE
                   <= max(event_time) FILTER (received_at < TIMESTAMP '2026-01-01') OVER (),
               false
           ) AS dropped,
           window_end + INTERVAL 10 MINUTE <= max(event_time) OVER () AS closed
    FROM decoded_messages
    WHERE event_time IS NOT NULL
)
SELECT window_start, window_end, home_team AS team,
       count(*) FILTER (dropped) AS missed_entries,
       sum(home_goals) FILTER (NOT dropped)::BIGINT AS streamed_goals,
       sum(home_goals)::BIGINT AS total_goals
FROM marked
WHERE closed
GROUP BY ALL
HAVING missed_entries > 0
