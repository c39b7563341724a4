WITH earlier AS (
    SELECT line_id, label, at_home, match_date,
           coalesce(arg_max((match_date, earned, scored - conceded), (match_date, line_id), 5)
               OVER (
               PARTITION BY team ORDER BY match_date
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
           ), []) AS games
    FROM history_appearances
), form AS (
    SELECT line_id, label, at_home,
           len(games)::INTEGER AS recent,
           coalesce(list_sum([game[2] FOR game IN games]), 0)::INTEGER AS points,
           coalesce(list_sum([game[3] FOR game IN games]), 0)::INTEGER AS goal_difference,
           (match_date - list_max([game[1] FOR game IN games]))::INTEGER AS rest_days
    FROM earlier
)
SELECT line_id, h.label,
       h.recent AS home_recent, h.points AS home_points,
       h.goal_difference AS home_goal_difference, h.rest_days AS home_rest_days,
       a.recent AS away_recent, a.points AS away_points,
       a.goal_difference AS away_goal_difference, a.rest_days AS away_rest_days
FROM form h JOIN form a USING (line_id)
WHERE h.at_home AND NOT a.at_home
