"""Parse CSV text stored in a column, for files that are ingested whole and have varying headers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    trim,
    when,
)

from pitchledger.functions import ColumnOrName, as_column
from pitchledger.functions.parsing import (
    DECIMAL_NUMBER,
    ISO_DATE,
    WHOLE_NUMBER,
    is_full_match,
)

# A field is either quoted with inner quotes doubled, or contains no quotes or commas (RFC 4180).
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_lines(text: ColumnOrName) -> Column:
    """Split text into lines, dropping the LF or CRLF line endings."""
    return split(text, r"\r?\n")


def split_chunks(text: ColumnOrName, chunk_size: int) -> Column:
    """Split text into chunks of ``chunk_size`` lines, preserving line endings.

    The last chunk may have fewer lines.
    """
    return regexp_extract_all(
        text, lit(rf"(?:[^\n]*+\n|[^\n]++){{1,{chunk_size}}}+"), 0
    )


def extract_header_line(text: ColumnOrName) -> Column:
    """Return the first line of a file, without the byte order mark or line ending."""
    return regexp_extract(text, r"\A\x{FEFF}?+([^\n]*?)(?:\r?\n|\z)", 1)


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    line = as_column(line)
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        is_full_match(line, f"{_FIELD}(?:,{_FIELD})*+"), transform(fields, _unquote)
    )


def parse_column_names(header: ColumnOrName) -> Column:
    """Parse a header line into trimmed, lowercase column names."""
    return transform(split_fields(header), lambda name: lower(trim(name)))


def infer_narrowest_type(value: ColumnOrName) -> Column:
    """Return the first type that fits: ``int``, ``bigint``, ``double``, ``date`` or ``string``."""
    value = as_column(value)
    is_integer = is_full_match(value, WHOLE_NUMBER)
    return (
        when(is_integer & value.try_cast("int").isNotNull(), "int")
        .when(is_integer & value.try_cast("bigint").isNotNull(), "bigint")
        .when(is_full_match(value, DECIMAL_NUMBER), "double")
        .when(
            is_full_match(value, ISO_DATE) & value.try_cast("date").isNotNull(), "date"
        )
        .otherwise("string")
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
