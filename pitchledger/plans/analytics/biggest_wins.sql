SELECT competition_id, season_year,
       row_number() OVER (
           PARTITION BY competition_id, season_year
           ORDER BY scored - conceded DESC, scored + conceded DESC, match_date, line_id
       )::INTEGER AS place,
       line_id, match_date, team AS winner, opponent AS loser,
       scored AS winner_goals, conceded AS loser_goals, scored - conceded AS margin,
       at_home AS won_at_home
FROM history_appearances
WHERE scored > conceded
QUALIFY place <= 3
