WITH days AS (
    SELECT team, season_year, count(*) AS matches,
           match_date - lag(match_date) OVER (PARTITION BY team, season_year ORDER BY match_date)
               AS gap
    FROM history_appearances
    GROUP BY team, season_year, match_date
)
SELECT team, season_year,
       sum(matches)::BIGINT AS played,
       count(*) FILTER (matches >= 2) AS double_booked_days,
       count(*) FILTER (gap < 3) AS short_gaps,
       min(gap)::INTEGER AS min_gap,
       median(gap)::DOUBLE AS median_gap
FROM days
GROUP BY team, season_year
