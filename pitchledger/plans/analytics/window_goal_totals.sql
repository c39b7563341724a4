SELECT window_start, window_end, team, total_goals FROM home_windows
