"""Parse CSV result files submitted by leagues, each with its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    forall,
    get,
    lit,
    nullif,
    posexplode,
    when,
)

from pitchledger.functions.csv_lines import (
    parse_column_names,
    extract_header_line,
    infer_narrowest_type,
    split_chunks,
    split_fields,
    split_lines,
)
from pitchledger.operators.shaping import with_columns_evaluated_once
from pitchledger.schema import EXTERNAL_DATE_COLUMN, MATCH_FIELDS

VALUE_COLUMNS = ("season", *MATCH_FIELDS)

_LINES_PER_CHUNK = 2000


def parse_files(files: DataFrame) -> DataFrame:
    """Return one row per non-empty data line, mapping fields to columns by header name.

    A line is ``well_formed`` if its quoting is valid and it has as many fields as the header.
    Malformed lines keep their ``raw_line`` and have null values. Empty fields and missing columns
    are also null.
    """
    is_well_formed = col("well_formed")

    def extract_field(column: str) -> Column:
        position = array_position(
            "header", EXTERNAL_DATE_COLUMN if column == "match_date" else column
        )
        field = get("fields", position.cast("int") - 1)
        return when(is_well_formed & (field != ""), field).alias(column)

    return _parse_data_lines(files).select(
        *_file_metadata_columns(files),
        "line_no",
        "well_formed",
        *(extract_field(column) for column in VALUE_COLUMNS),
        when(~is_well_formed, col("line")).alias("raw_line"),
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file from its well-formed lines."""
    files = files.select("file_id", "csv_text")
    values = (
        _parse_data_lines(files)
        .where("well_formed")
        .select("file_id", posexplode("fields").alias("index", "value"))
        .where(col("value") != "")
    )
    observed_types = (
        values.groupBy("file_id", "index", infer_narrowest_type("value").alias("type"))
        .count()
        .groupBy("file_id", "index")
        .agg(collect_list("type").alias("types"), F.sum("count").alias("filled"))
    )

    def has_only_types(*allowed_types: str) -> Column:
        return forall("types", lambda type_name: type_name.isin(*allowed_types))

    inferred_type = (
        when(has_only_types("int"), "int")
        .when(has_only_types("int", "bigint"), "bigint")
        .when(has_only_types("int", "bigint", "double"), "double")
        .when(has_only_types("date"), "date")
        .otherwise("string")
    )
    header = nullif(extract_header_line("csv_text"), lit(""))
    columns = files.select(
        "file_id", posexplode(parse_column_names(header)).alias("index", "name")
    )
    return columns.join(observed_types, ["file_id", "index"], "left").select(
        "file_id",
        (col("index") + 1).alias("column_no"),
        col("name").alias("column_name"),
        inferred_type.alias("inferred_type"),
        coalesce("filled", lit(0)).alias("filled"),
    )


def _file_metadata_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name != "csv_text"]


def _parse_data_lines(files: DataFrame) -> DataFrame:
    """Return the non-empty lines after each header, numbered and split into fields.

    Lines are rebalanced in chunks before parsing, so a very large file is spread over many tasks.
    """
    file_columns = [*_file_metadata_columns(files), "header"]
    chunks = posexplode(split_chunks("csv_text", _LINES_PER_CHUNK)).alias(
        "chunk_no", "chunk"
    )
    lines = (
        files.withColumn("header", parse_column_names(extract_header_line("csv_text")))
        .select(*file_columns, chunks)
        .hint("rebalance")
        .select(
            *file_columns,
            "chunk_no",
            posexplode(split_lines("chunk")).alias("offset", "line"),
        )
        .withColumn("line_no", col("chunk_no") * _LINES_PER_CHUNK + col("offset") + 1)
        .where((col("line_no") > 1) & (col("line") != ""))
    )
    field_count_matches = array_size("fields") == array_size("header")
    return with_columns_evaluated_once(lines, fields=split_fields("line")).withColumn(
        "well_formed", coalesce(field_count_matches, lit(False))
    )
