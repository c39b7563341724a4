SELECT * FROM season_export
