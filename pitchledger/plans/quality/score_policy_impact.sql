WITH treated AS (
    SELECT h.competition_id, policy,
           CASE policy WHEN 'keep' THEN complete
                       WHEN 'zero' THEN true
                       ELSE h.home_goals IS NOT NULL AND h.away_goals IS NOT NULL END AS stays,
           coalesce(h.home_goals, if(policy = 'zero', 0, NULL))::BIGINT AS home,
           coalesce(h.away_goals, if(policy = 'zero', 0, NULL))::BIGINT AS away
    FROM (SELECT *, unnest(['keep', 'zero', 'drop']) AS policy FROM history_lines) h
    JOIN match_history raw USING (line_id)
    WHERE (raw.match_date || raw.home_team || raw.away_team) IS NOT NULL
)
SELECT competition_id, policy,
       count(*) FILTER (stays) AS n_rows,
       count(*) FILTER (stays AND home > away) AS home_wins,
       count(*) FILTER (stays AND coalesce(home = away, true)) AS draws,
       count(*) FILTER (stays AND home < away) AS away_wins,
       coalesce(sum(home + away) FILTER (stays), 0)::BIGINT AS goals
FROM treated
GROUP BY competition_id, policy
