"""CSV and Parquet readers and writers, with consistent error handling for missing input."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, count_if, trim, try_to_date
from pyspark.sql.types import StructType

from pitchledger.errors import MissingColumnsError, MissingInputError
from pitchledger.schema import EXTERNAL_DATE_COLUMN, MATCH_FIELDS

# The leading columns of a season export, in order; ``match_date`` is written as ``date``.
EXPORT_COLUMNS = (
    "season",
    "match_date",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
)

# Metadata columns added by jobs. Unlike manually entered columns, these are cast on read.
_METADATA_COLUMN_TYPES = {
    "line_id": "bigint",
    "export_id": "bigint",
    "competition_id": "bigint",
    "exported_at": "timestamp",
}

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which the parser would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_LINES_PER_FILE = 1_000_000

# Spark reads a quoted empty field as null unless ``nullValue`` is set to another string.
_UNUSED_NULL_MARKER = "\N{SYMBOL FOR NULL}null\N{SYMBOL FOR NULL}"


@contextmanager
def expecting_input(path: str) -> Iterator[None]:
    """Re-raise Spark errors for a missing or empty path as ``MissingInputError``."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(f"no input found at {path}") from error
        raise


def require_columns(
    df: DataFrame, columns: Iterable[str], source_name: str
) -> DataFrame:
    """Validate that ``df`` contains all of ``columns`` and return it unchanged."""
    if missing := [name for name in columns if name not in df.columns]:
        raise MissingColumnsError(
            f"{source_name} lacks the columns {', '.join(missing)}"
        )
    return df


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file or directory. For streaming output, only committed files are read."""
    reader = spark.read.schema(schema) if schema else spark.read
    with expecting_input(path):
        return reader.parquet(path)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return a DataFrame backed by the written files."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


@dataclass(frozen=True)
class CsvInput:
    """A set of CSV files with a common header. Columns are resolved by name, not position.

    Header names are trimmed and lowercased, and ``date`` is renamed to ``match_date``. The read
    fails if headers differ between files, so columns cannot be silently misaligned.

    Attributes:
        path: a file, directory or glob pattern.
        roles: mapping of header names to column names, for nonstandard or incorrect headers.
        infer_types: infer the schema with an extra pass; otherwise values are read as strings.
        multiline: allow line breaks in quoted fields. Each file is then read by a single task.
        date_formats: Spark date patterns, such as ``M/d/yyyy``, for parsing nonstandard dates.
        keep_empty_text: read ``""`` as an empty string. Unquoted empty fields are always null.
    """

    path: str
    roles: Mapping[str, str] = field(default_factory=dict)
    infer_types: bool = False
    multiline: bool = False
    date_formats: Sequence[str] = ()
    keep_empty_text: bool = False

    def read(
        self, spark: SparkSession, required: Iterable[str] = MATCH_FIELDS
    ) -> DataFrame:
        """Read all files into a DataFrame.

        Raises:
            MissingInputError: if there are no files.
            MissingColumnsError: if the header lacks one of the ``required`` columns.
        """
        reader = spark.read.options(**_CSV_OPTIONS).options(
            enforceSchema=False, inferSchema=self.infer_types, multiLine=self.multiline
        )
        if self.keep_empty_text:
            reader = reader.option("nullValue", _UNUSED_NULL_MARKER)
        with expecting_input(self.path):
            df = reader.csv(self.path)

        column_map = {
            header.strip().lower(): name.lower() for header, name in self.roles.items()
        }
        headers = (header.strip().lower() for header in df.columns)
        names = (column_map.get(header, header) for header in headers)
        df = df.toDF(
            *("match_date" if name == EXTERNAL_DATE_COLUMN else name for name in names)
        )
        parsed_columns = {
            name: col(name).try_cast(dtype)
            for name, dtype in _METADATA_COLUMN_TYPES.items()
            if name in df.columns
        }
        if self.date_formats:
            raw_date = col("match_date").cast("string")
            dates = (
                try_to_date(trim(raw_date), pattern) for pattern in self.date_formats
            )
            parsed_columns["match_date"] = coalesce(
                coalesce(*dates).cast("string"), raw_date
            )
        return require_columns(df, required, self.path).withColumns(parsed_columns)


def write_csv(df: DataFrame, path: str) -> CsvInput:
    """Write ``df`` as UTF-8 CSV with a header, overwriting any existing output.

    Returns a ``CsvInput`` that round-trips all strings exactly. Embedded line breaks make the
    files unsplittable, so records per file are capped to keep each close to one input split.
    """
    row_text = concat_ws("", *(name for name, dtype in df.dtypes if dtype == "string"))
    has_line_break = row_text.contains("\n") | row_text.contains("\r")
    observation = Observation()
    df = df.observe(observation, count_if(has_line_break).alias("breaks"))
    writer = df.withColumnRenamed("match_date", EXTERNAL_DATE_COLUMN).write.mode(
        "overwrite"
    )
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=_LINES_PER_FILE).csv(path)
    return CsvInput(path, multiline=observation.get["breaks"] > 0, keep_empty_text=True)
