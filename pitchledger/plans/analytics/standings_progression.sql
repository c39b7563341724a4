WITH months AS (
    SELECT DISTINCT competition_id, season_year,
           date_trunc('month', match_date)::DATE AS month_start
    FROM history_matches
), placed AS (
    SELECT competition_id, season_year, month_start, team,
           count(*) AS played,
           sum(earned)::BIGINT AS points,
           sum(scored - conceded)::BIGINT AS goal_difference,
           rank() OVER (
               PARTITION BY competition_id, month_start
               ORDER BY points DESC, goal_difference DESC, sum(scored) DESC
           )::INTEGER AS place
    FROM months JOIN history_appearances USING (competition_id, season_year)
    WHERE match_date <= last_day(month_start)
    GROUP BY competition_id, season_year, month_start, team
)
SELECT *, lag(place) OVER in_order - place AS places_gained
FROM placed
WINDOW in_order AS (PARTITION BY competition_id, season_year, team ORDER BY month_start)
