SELECT competition_id,
       row_number() OVER (competition ORDER BY match_date DESC, home_team, away_team)::INTEGER
           AS place,
       match_date, home_team, away_team,
       home_goals || '-' || away_goals AS score,
       count(*) OVER competition AS competition_matches
FROM season_matches
WINDOW competition AS (PARTITION BY competition_id)
QUALIFY place <= 5
