"""Readers for raw landing tables, each a Parquet file or directory named ``<name>.parquet``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchledger.errors import MissingInputError
from pitchledger.schema import TABLE_SCHEMAS
from pitchledger.sources import storage
from pitchledger.sources.files import read_parquet


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in a landing directory."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return read_parquet(spark, table_path(folder, name), TABLE_SCHEMAS[name])


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table as a stream, including files added later."""
    return stream_files(spark, table_path(folder, name), TABLE_SCHEMAS[name])


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single file, or all existing and new files under a directory, oldest first."""
    if not storage.exists(spark, path):
        raise MissingInputError(f"no input found at {path}")
    reader = (
        spark.readStream.schema(schema)
        .format(file_format)
        .option("recursiveFileLookup", True)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not is_single_file(spark, path):
        return reader.load(path)
    # The file source rejects a single file path but accepts a glob that matches only that file.
    parent, separator, name = path.rpartition("/")
    return reader.load(f"{parent}{separator}{{{name}}}")


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    return storage.list_names(spark, path) == [path.rpartition("/")[2]]


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a small set of rows, such as literals or CLI arguments."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
