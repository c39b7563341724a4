WITH cells AS (
    SELECT competition_id,
           unnest(['match_date', 'home_team', 'away_team', 'home_goals', 'away_goals'])
               AS column_name,
           unnest([match_date, home_team, away_team, home_goals, away_goals]) AS cell
    FROM match_history
), judged AS (
    SELECT *, count(cell) OVER (PARTITION BY competition_id, column_name, cell) AS occurrences,
           CASE WHEN column_name = 'match_date' THEN read_time(cell) IS NULL
                WHEN column_name LIKE '%goals' THEN read_score(cell) IS NULL
                ELSE regexp_full_match(cell, ' *\d* *') END AS unusable
    FROM cells
)
SELECT competition_id, column_name,
       count(*) AS n_rows,
       count(*) - count(cell) AS n_null,
       count(cell) FILTER (unusable) AS n_unusable,
       count(DISTINCT cell) AS n_distinct,
       max(length(cell))::INTEGER AS max_length,
       first(cell ORDER BY occurrences DESC, cell) AS top_value
FROM judged
GROUP BY competition_id, column_name
