WITH latest AS (
    SELECT * FROM result_files
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, file_id DESC) = 1
), typed AS (
    SELECT file_path, line_no, file_id, competition_id,
           read_time(match_date)::DATE AS match_date,
           home_team, away_team,
           read_score(home_goals) AS home_goals,
           read_score(away_goals) AS away_goals
    FROM file_rows JOIN latest USING (file_id)
)
SELECT * FROM typed WHERE match_fault(typed) IS NULL
