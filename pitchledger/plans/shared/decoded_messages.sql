-- Every message with the six fields of its payload.
WITH texts AS (
    SELECT *, try(decode(payload)) AS body FROM match_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc
    FROM texts
), fields AS (
    SELECT message_id, competition_id,
           make_timestamp(epoch_us(received_at)) AS received_at,
           doc IS NOT NULL AS is_object,
           doc ->> 'date' AS date_text,
           doc ->> 'season' AS season,
           doc ->> 'home_team' AS home_team,
           doc ->> 'away_team' AS away_team,
           CASE WHEN json_type(doc, 'home_goals') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> 'home_goals' AS INTEGER) END AS home_goals,
           CASE WHEN json_type(doc, 'away_goals') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> 'away_goals' AS INTEGER) END AS away_goals
    FROM objects
)
SELECT *, read_time(date_text) AS event_time, event_time::DATE AS match_date,
       time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end
FROM fields
