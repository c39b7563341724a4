SELECT message_id, date_text, season, home_team, away_team, home_goals, away_goals, event_time,
       CASE WHEN NOT is_object THEN 'bad_json'
            WHEN event_time IS NULL THEN 'bad_date' ELSE 'ok' END AS verdict
FROM decoded_messages
