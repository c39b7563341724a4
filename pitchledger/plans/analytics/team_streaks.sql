WITH numbered AS (
    SELECT team, match_date, earned,
           row_number() OVER (PARTITION BY team ORDER BY match_date, line_id) AS match_no,
           count(*) OVER (PARTITION BY team) AS matches
    FROM history_appearances
), kinds AS (
    SELECT *, unnest(CASE earned WHEN 3 THEN ['winning', 'unbeaten']
                                 WHEN 1 THEN ['unbeaten'] ELSE ['losing'] END) AS streak_kind
    FROM numbered
), islands AS (
    SELECT *, match_no - row_number() OVER (PARTITION BY team, streak_kind ORDER BY match_no) AS run
    FROM kinds
)
SELECT team, streak_kind, count(*) AS run_length,
       min(match_date) AS first_date, max(match_date) AS last_date,
       bool_or(match_no = matches) AS ongoing
FROM islands
GROUP BY team, streak_kind, run
QUALIFY row_number() OVER (PARTITION BY team, streak_kind ORDER BY run_length DESC, run) = 1
