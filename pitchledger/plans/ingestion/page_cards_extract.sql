SELECT page_id, card_no, status_text, home_team, away_team, home_score, away_score, verdict
FROM page_cards
