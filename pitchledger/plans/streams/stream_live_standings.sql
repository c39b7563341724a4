WITH sides AS (
    SELECT competition_id, year(match_date - INTERVAL 7 MONTH)::INTEGER AS season_year,
           unnest([home_team, away_team]) AS team,
           unnest([home_goals, away_goals]) AS scored,
           unnest([away_goals, home_goals]) AS conceded
    FROM feed_matches
)
SELECT competition_id, season_year, team,
       count(*) AS played,
       3 * count(*) FILTER (scored > conceded) + count(*) FILTER (scored = conceded) AS points,
       sum(scored)::BIGINT AS goals_for,
       sum(conceded)::BIGINT AS goals_against,
       rank() OVER (
           PARTITION BY competition_id, season_year
           ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC
       )::INTEGER AS place
FROM sides
GROUP BY competition_id, season_year, team
