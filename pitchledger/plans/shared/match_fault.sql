-- The first rule that a typed row breaks, given the row's alias; null if it is valid.
CASE WHEN $column.match_date IS NULL THEN 'bad_date'
     WHEN regexp_full_match(coalesce($column.home_team, ''), ' *\d* *')
       OR regexp_full_match(coalesce($column.away_team, ''), ' *\d* *') THEN 'bad_team'
     WHEN $column.home_team = $column.away_team THEN 'same_team'
     WHEN $column.home_goals IS NULL OR $column.away_goals IS NULL THEN 'bad_score'
     WHEN $column.home_goals NOT BETWEEN 0 AND 99
       OR $column.away_goals NOT BETWEEN 0 AND 99 THEN 'score_range'
END
