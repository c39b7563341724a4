WITH requests AS (
    SELECT DISTINCT request_id, home_team, away_team,
           make_timestamp(epoch_us(requested_at)) AS requested_at
    FROM prediction_requests
)
SELECT requests.*, message_id, received_at AS settled_at,
       ['away_win', 'draw', 'home_win'][sign(home_goals - away_goals) + 2] AS result
FROM requests JOIN decoded_messages m USING (home_team, away_team)
WHERE match_fault(m) IS NULL AND received_at BETWEEN requested_at AND requested_at + INTERVAL 7 DAY
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, message_id) = 1
