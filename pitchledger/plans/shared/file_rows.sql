-- Every non-empty line after a header, with its values by header name.
SELECT file_id, line_no, well_formed,
       nullif(usable[list_position(header, 'season')], '') AS season,
       nullif(usable[list_position(header, 'date')], '') AS match_date,
       nullif(usable[list_position(header, 'home_team')], '') AS home_team,
       nullif(usable[list_position(header, 'away_team')], '') AS away_team,
       nullif(usable[list_position(header, 'home_goals')], '') AS home_goals,
       nullif(usable[list_position(header, 'away_goals')], '') AS away_goals,
       if(well_formed, NULL, line) AS raw_line
FROM (SELECT *, if(well_formed, fields, NULL) AS usable FROM file_lines)
WHERE line_no > 1 AND line <> ''
