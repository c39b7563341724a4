WITH flags AS (
    SELECT export_id,
           read_score(home_team) IS NOT NULL AS numeric_home,
           read_score(away_team) IS NOT NULL AS numeric_away,
           home_goals IS NOT NULL AND read_score(home_goals) IS NULL AS bad_home,
           away_goals IS NOT NULL AND read_score(away_goals) IS NULL AS bad_away
    FROM season_results
)
SELECT export_id, count(*) AS n_rows,
       count(*) FILTER (numeric_home) AS numeric_home_teams,
       count(*) FILTER (numeric_away) AS numeric_away_teams,
       count(*) FILTER (bad_home) AS bad_home_scores,
       count(*) FILTER (bad_away) AS bad_away_scores,
       CASE WHEN 2 * count(*) FILTER (numeric_away AND bad_away) > count(*) THEN 'swapped'
            WHEN bool_or(numeric_home OR numeric_away OR bad_home OR bad_away) THEN 'dirty'
            ELSE 'clean' END AS verdict
FROM flags
GROUP BY export_id
