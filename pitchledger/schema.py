"""Landing table schemas and the column groups shared across jobs."""

# Canonical internal names of the five columns that make up a match result.
MATCH_FIELDS = ("match_date", "home_team", "away_team", "home_goals", "away_goals")

# Teams have no ID, so a match's natural key is its competition, date and team names.
FIXTURE_KEY = ("competition_id", "match_date", "home_team", "away_team")
TEAM_COLUMNS = ("home_team", "away_team")
SCORE_COLUMNS = ("home_goals", "away_goals")
SIDES = ("home", "away")
LEAGUE_SEASON_KEY = ("competition_id", "season_year")

# Assigned to results from single-competition sources, which provide no competition ID.
DEFAULT_COMPETITION_ID = 0

# Name of the match date field in CSV headers and JSON messages.
EXTERNAL_DATE_COLUMN = "date"

_RAW_MATCH_SCHEMA = "match_date string, home_team string, away_team string, home_goals string, away_goals string"
TYPED_MATCH_SCHEMA = "match_date date, home_team string, away_team string, home_goals int, away_goals int"

TABLE_SCHEMAS = {
    "match_history": f"line_id bigint, competition_id bigint, {_RAW_MATCH_SCHEMA}",
    "season_results": (
        "line_id bigint, export_id bigint, competition_id bigint, exported_at timestamp, "
        f"season string, {_RAW_MATCH_SCHEMA}"
    ),
    "result_files": (
        "file_id bigint, competition_id bigint, file_path string, landed_at timestamp, "
        "csv_text string"
    ),
    "result_pages": (
        "page_id bigint, competition_id bigint, url string, fetched_at timestamp, "
        "http_status int, html string"
    ),
    "match_messages": (
        "message_id bigint, competition_id bigint, received_at timestamp, payload binary"
    ),
    "prediction_requests": (
        "request_id bigint, requested_at timestamp, home_team string, away_team string"
    ),
    "competitions": (
        "competition_id bigint, competition_name string, kind string, district string, tier int, "
        "season_label string, results_url string"
    ),
    "fallback_results": (
        "competition_id bigint, season string, match_date string, home_team string, "
        "away_team string, home_goals int, away_goals int"
    ),
}
