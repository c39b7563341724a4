SELECT team, match_year,
       count(*) FILTER (at_home) AS home_played,
       count(*) FILTER (NOT at_home) AS away_played,
       sum(if(at_home, scored, 0))::BIGINT AS home_scored,
       sum(if(at_home, conceded, 0))::BIGINT AS home_conceded,
       sum(if(at_home, 0, scored))::BIGINT AS away_scored,
       sum(if(at_home, 0, conceded))::BIGINT AS away_conceded,
       home_scored + away_scored AS total_goals,
       count(*) FILTER (conceded = 0) AS clean_sheets
FROM history_appearances
GROUP BY team, match_year
