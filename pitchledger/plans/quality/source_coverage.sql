WITH dated_cards AS (
    SELECT * REPLACE (read_time(match_date)::DATE AS match_date)
    FROM page_cards WHERE verdict = 'played'
), reports AS (
    SELECT competition_id, match_date, home_team, away_team, 'pages' AS source,
           epoch_us(fetched_at) AS reported_us
    FROM dated_cards c WHERE match_fault(c) IS NULL
    UNION ALL
    SELECT competition_id, match_date, home_team, away_team, 'feed', epoch_us(received_at)
    FROM decoded_messages m WHERE competition_id IS NOT NULL AND match_fault(m) IS NULL
    UNION ALL
    SELECT competition_id, match_date, home_team, away_team, 'exports', epoch_us(exported_at)
    FROM season_lines s WHERE match_fault(s) IS NULL
), first_reports AS (
    SELECT * EXCLUDE (reported_us), min(reported_us) // 1000000 AS reported
    FROM reports GROUP BY ALL
), fixtures AS (
    SELECT competition_id, match_date, home_team, away_team,
           min(reported) AS earliest, count(*) AS reporters
    FROM first_reports GROUP BY ALL
)
SELECT competition_id, source,
       count(reported) AS fixtures,
       count(reported) / count(*) AS coverage,
       count(reported) FILTER (reporters = 1) AS only_here,
       count(*) FILTER (reported = earliest) AS first_here,
       avg(reported - earliest) / 3600 AS mean_lag_hours
FROM (SELECT *, unnest(['pages', 'feed', 'exports']) AS source FROM fixtures)
LEFT JOIN first_reports USING (competition_id, match_date, home_team, away_team, source)
GROUP BY ALL
