WITH dated_cards AS (
    SELECT * REPLACE (read_time(match_date)::DATE AS match_date)
    FROM page_cards WHERE verdict = 'played'
), reports AS (
    SELECT competition_id, match_date, home_team, away_team, home_goals, away_goals,
           'exports' AS source, 1 AS trust, epoch_us(exported_at) AS sent, line_id AS id, 0 AS card
    FROM season_lines s WHERE match_fault(s) IS NULL
    UNION ALL
    SELECT competition_id, match_date, home_team, away_team, home_goals, away_goals,
           'feed', 2, epoch_us(received_at), message_id, 0
    FROM decoded_messages m WHERE competition_id IS NOT NULL AND match_fault(m) IS NULL
    UNION ALL
    SELECT competition_id, match_date, home_team, away_team, home_goals, away_goals,
           'pages', 3, epoch_us(fetched_at), page_id, card_no
    FROM dated_cards c WHERE match_fault(c) IS NULL
    UNION ALL
    SELECT competition_id, match_date, home_team, away_team, home_goals, away_goals,
           'history', 4, 0, line_id, 0
    FROM history_lines h WHERE match_fault(h) IS NULL
), votes AS (
    SELECT * FROM (
        SELECT *, (competition_id, match_date, team_key(home_team), team_key(away_team)) AS game
        FROM reports)
    QUALIFY row_number() OVER (PARTITION BY game, source ORDER BY sent DESC, id DESC, card) = 1
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY game)::INTEGER AS n_sources,
           count(*) OVER (PARTITION BY game, home_goals, away_goals)::INTEGER AS n_agreeing
    FROM votes
)
SELECT competition_id, match_date, home_team, away_team, home_goals, away_goals, source,
       n_sources, n_agreeing
FROM counted
QUALIFY row_number() OVER (PARTITION BY game ORDER BY n_agreeing DESC, trust) = 1
