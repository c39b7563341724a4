WITH delivered AS (
    SELECT *, date_trunc('month', received_at)::DATE AS delivery_month FROM decoded_messages
), watermarks AS (
    SELECT delivery_month,
           max(max(event_time)) OVER (
               ORDER BY delivery_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - INTERVAL 10 MINUTE AS watermark_at
    FROM delivered
    GROUP BY delivery_month
)
SELECT delivery_month, watermark_at,
       count(*) AS received,
       count(*) FILTER (event_time IS NULL) AS rejected,
       count(*) FILTER (window_end <= watermark_at) AS late,
       received - rejected - late AS accepted,
       coalesce(sum(home_goals) FILTER (window_end <= watermark_at), 0)::BIGINT AS late_home_goals
FROM delivered JOIN watermarks USING (delivery_month)
GROUP BY delivery_month, watermark_at
