WITH sightings AS (
    SELECT * FROM page_cards WHERE verdict = 'played'
    QUALIFY card_no = min(card_no) OVER (PARTITION BY page_id, match_date, home_team, away_team)
)
SELECT page_id, match_date, home_team, away_team, url, fetched_at,
       lag(home_goals) OVER in_order AS old_home_goals,
       lag(away_goals) OVER in_order AS old_away_goals,
       home_goals AS new_home_goals,
       away_goals AS new_away_goals
FROM sightings
WINDOW in_order AS (PARTITION BY url, match_date, home_team, away_team ORDER BY fetched_at, page_id)
QUALIFY old_home_goals <> home_goals OR old_away_goals <> away_goals
