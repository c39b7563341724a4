-- The results on each url's latest fetch, and the fallback rows of competitions without any.
WITH latest AS (
    SELECT page_id FROM result_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
), scraped AS (
    SELECT competition_id, season_label AS season, match_date, home_team, away_team,
           home_goals, away_goals
    FROM page_cards JOIN latest USING (page_id) LEFT JOIN competitions USING (competition_id)
    WHERE verdict = 'played'
)
SELECT *, 'page' AS origin FROM scraped
UNION ALL
SELECT *, 'fallback' FROM fallback_results ANTI JOIN scraped USING (competition_id)
