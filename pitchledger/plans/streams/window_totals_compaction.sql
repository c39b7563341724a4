SELECT date_trunc('month', window_start)::DATE AS month_start, team, count(*) AS n_windows,
       sum(w.total_goals)::BIGINT AS total_goals, max(w.total_goals) AS best_window_goals
FROM home_windows w
WHERE closed
GROUP BY ALL
