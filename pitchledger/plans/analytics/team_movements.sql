WITH counted AS (
    SELECT team, season_year, competition_id, tier, count(*) AS played
    FROM history_appearances JOIN competitions USING (competition_id)
    WHERE kind = 'league' AND tier IS NOT NULL
    GROUP BY ALL
), placed AS (
    SELECT team, season_year, first(tier ORDER BY played DESC, tier) AS tier
    FROM counted WHERE played >= 5
    GROUP BY team, season_year
)
SELECT team, season_year, earlier.tier AS old_tier, placed.tier AS new_tier,
       CASE WHEN old_tier IS NULL THEN 'entered' WHEN new_tier IS NULL THEN 'left'
            WHEN new_tier < old_tier THEN 'promoted' ELSE 'relegated' END AS movement
FROM placed
FULL JOIN (SELECT team, season_year + 1 AS season_year, tier FROM placed) earlier
    USING (team, season_year)
WHERE old_tier IS DISTINCT FROM new_tier
  AND season_year > (SELECT min(season_year) FROM counted)
  AND season_year <= (SELECT max(season_year) FROM counted)
