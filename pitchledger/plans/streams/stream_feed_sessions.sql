WITH gaps AS (
    SELECT *, received_at > lag(received_at) OVER in_order + INTERVAL 10 MINUTE AS opens
    FROM decoded_messages
    WINDOW in_order AS (PARTITION BY competition_id ORDER BY received_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY competition_id ORDER BY received_at)
        AS burst
    FROM gaps
)
SELECT competition_id, min(received_at) AS first_at, max(received_at) AS last_at,
       count(*) AS n_messages,
       count(*) FILTER (event_time IS NULL) AS n_undated,
       count(*) FILTER (received_at > event_time + INTERVAL 48 HOUR) AS n_stale
FROM numbered
GROUP BY competition_id, burst
