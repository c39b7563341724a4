WITH past AS (
    SELECT * FROM history_matches WHERE match_date < DATE '2025-08-01'
), earlier AS (
    SELECT competition_id, count(*) AS matches, avg(home_goals + away_goals) AS goals,
           avg((label = 0)::INTEGER) AS home, avg((label = 1)::INTEGER) AS draw,
           avg((label = 2)::INTEGER) AS away
    FROM past GROUP BY competition_id
), present AS (
    SELECT competition_id, count(*) AS matches, avg(home_goals + away_goals) AS goals,
           avg((label = 0)::INTEGER) AS home, avg((label = 1)::INTEGER) AS draw,
           avg((label = 2)::INTEGER) AS away,
           avg((home_team NOT IN (SELECT home_team FROM past)
                OR away_team NOT IN (SELECT away_team FROM past))::INTEGER) AS unseen_share
    FROM season_matches WHERE match_date >= DATE '2025-08-01' GROUP BY competition_id
)
SELECT competition_id, coalesce(e.matches, 0) AS past_matches, p.matches AS current_matches,
       e.goals AS past_goals_per_match, p.goals AS current_goals_per_match,
       (abs(e.home - p.home) + abs(e.draw - p.draw) + abs(e.away - p.away)) / 2 AS outcome_shift,
       unseen_share
FROM present p LEFT JOIN earlier e USING (competition_id)
