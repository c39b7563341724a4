"""Shared test data builders and assertion helpers."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from pitchledger.schema import TABLE_SCHEMAS
from pitchledger.sources.tables import create_local_dataframe

MATCHES_SCHEMA = (
    "line_id bigint, competition_id bigint, match_date date, home_team string, away_team string, "
    "home_goals int, away_goals int"
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def payload(match_date, home_team, away_team, home_goals, away_goals, **extra_fields):
    fields = {
        "date": match_date,
        "season": "2025-2026",
        "home_team": home_team,
        "away_team": away_team,
    }
    return json.dumps(
        {**fields, "home_goals": home_goals, "away_goals": away_goals, **extra_fields}
    ).encode()


def write_rows(path, table_name, rows):
    """Write tuples to a single Parquet file using the schema of the given landing table."""
    columns = [column.split() for column in TABLE_SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, **rows):
    """Write all landing tables. Tables with no rows provided are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(Path(folder) / f"{name}.parquet", name, rows.get(name, []))
    return str(folder)


def table(spark, name, rows):
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS[name])


def random_matches(count, teams, competitions=1, days=700, seed=1):
    """Generate typed match rows, skewed so the first team plays about a third, often on the same day."""
    rng = random.Random(seed)
    team_names = [f"Team {index:02d}" for index in range(teams)]
    rows = []
    for line_id in rng.sample(range(10 * count), count):
        pair = rng.sample(team_names[1:], 2)
        if rng.random() < 1 / 3:
            pair[rng.randrange(2)] = team_names[0]
        match_date = date(2020, 8, 1) + timedelta(days=rng.randrange(days))
        goals = rng.randrange(4), rng.randrange(3)
        rows.append((line_id, rng.randrange(competitions), match_date, *pair, *goals))
    return rows


def run_sql(tables_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    return _sorted_tuples((df.select(*columns) if columns else df).toArrow())


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same column names, types and rows, ignoring row order."""
    assert _layout(actual) == _layout(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_tuples(actual), _sorted_tuples(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _layout(arrow_table):
    def get_type_name(arrow_type):
        if pa.types.is_list(arrow_type):
            return f"list of {arrow_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)

    return [(field.name, get_type_name(field.type)) for field in arrow_table.schema]


def _sorted_tuples(arrow_table):
    def normalise(value):
        return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value

    def sort_key(row):
        return [
            (v is not None, round(v, 7) if isinstance(v, float) else v) for v in row
        ]

    return sorted(
        (tuple(map(normalise, row.values())) for row in arrow_table.to_pylist()),
        key=sort_key,
    )


def _values_equal(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
