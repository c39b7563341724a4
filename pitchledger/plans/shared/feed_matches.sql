-- Per fixture, the valid message that was received last.
SELECT competition_id, match_date, home_team, away_team, home_goals, away_goals, message_id,
       received_at AS updated_at,
       min(received_at) OVER fixture AS first_seen_at,
       count(*) OVER fixture AS n_messages
FROM decoded_messages m
WHERE competition_id IS NOT NULL AND match_fault(m) IS NULL
WINDOW fixture AS (PARTITION BY competition_id, match_date, home_team, away_team)
QUALIFY row_number() OVER (fixture ORDER BY received_at DESC, message_id DESC) = 1
