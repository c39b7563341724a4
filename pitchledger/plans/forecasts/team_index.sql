SELECT side, team, count(*) AS frequency,
       row_number() OVER (PARTITION BY side ORDER BY frequency DESC, team) - 1 AS team_index
FROM (
    SELECT unnest(['home', 'away']) AS side, unnest([home_team, away_team]) AS team
    FROM history_lines WHERE complete
)
GROUP BY side, team
