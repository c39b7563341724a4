WITH dated AS (
    SELECT *, date_trunc('minute', received_at) AS batch
    FROM decoded_messages WHERE event_time IS NOT NULL
), batches AS (
    SELECT batch, max(max(event_time)) OVER (
        ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reached
    FROM dated GROUP BY batch
), tried AS (
    SELECT *, unnest([10, 60, 6 * 60, 1440, 3 * 1440, 7 * 1440, 30 * 1440, 90 * 1440]) AS minutes
    FROM dated JOIN batches USING (batch)
), judged AS (
    SELECT *, window_end <= reached - to_minutes(minutes) AS is_late FROM tried
)
SELECT minutes AS lateness_minutes, count(*) AS messages,
       count(*) FILTER (is_late) AS late,
       coalesce(sum(home_goals) FILTER (is_late), 0)::BIGINT AS late_home_goals,
       late / messages AS late_share
FROM judged
GROUP BY minutes
