SELECT competition_id, read_time(match_date)::DATE AS match_date, home_team, away_team,
       home_goals, away_goals, page_id, fetched_at AS first_seen_at
FROM page_cards c
WHERE verdict = 'played' AND read_time(match_date) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY competition_id, c.match_date, home_team, away_team
    ORDER BY fetched_at, page_id, card_no
) = 1
