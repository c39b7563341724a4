WITH members AS (
    SELECT competition_id, season_year, team
    FROM history_appearances JOIN competitions USING (competition_id)
    WHERE kind = 'league'
    GROUP BY ALL HAVING count(*) >= 5
)
SELECT competition_id, season_year, host.team AS home_team, guest.team AS away_team
FROM members host JOIN members guest USING (competition_id, season_year)
WHERE host.team <> guest.team
EXCEPT
SELECT competition_id, season_year, home_team, away_team FROM history_matches
