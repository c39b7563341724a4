WITH exports AS (
    SELECT competition_id, export_id, make_timestamp(epoch_us(max(exported_at))) AS sent_at,
           row_number() OVER (ORDER BY sent_at, export_id, competition_id) AS turn
    FROM season_lines GROUP BY competition_id, export_id
), listed AS (
    SELECT turn, competition_id, match_date, home_key, away_key,
           arg_max(home_goals || '-' || away_goals, line_id) AS score
    FROM (SELECT *, team_key(home_team) AS home_key, team_key(away_team) AS away_key
          FROM season_lines s WHERE match_fault(s) IS NULL)
    JOIN exports USING (competition_id, export_id)
    GROUP BY ALL
), sized AS (
    SELECT *, (SELECT count(*) FROM listed WHERE turn = e.turn) AS fixtures FROM exports e
), compared AS (
    SELECT new.turn, old.turn AS before, count(*) AS repeated,
           count(*) FILTER (old.score <> new.score) AS corrected
    FROM listed new JOIN listed old USING (competition_id, match_date, home_key, away_key)
    WHERE old.turn < new.turn
    GROUP BY new.turn, old.turn
    QUALIFY old.turn = max(old.turn) OVER (PARTITION BY new.turn)
)
SELECT new.competition_id, new.export_id, new.sent_at AS exported_at,
       old.export_id AS previous_export_id, new.fixtures,
       new.fixtures - coalesce(repeated, 0) AS added,
       coalesce(corrected, 0) AS corrected,
       coalesce(old.fixtures - repeated, 0) AS withdrawn,
       new.fixtures < 0.9 * coalesce(old.fixtures, 1) AS looks_cut_off
FROM sized new LEFT JOIN compared USING (turn) LEFT JOIN sized old ON old.turn = before
