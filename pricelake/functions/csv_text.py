"""CSV parsing helpers for resolving columns by header name.

Spark's CSV source resolves columns by position, so files that differ in column order would silently swap values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from pricelake.functions.frames import ColumnLike, column
from pricelake.functions.numbers import parse_number, parse_whole_number
from pricelake.functions.times import parse_date, parse_time
from pricelake.schemas import DATE, INTEGER, NUMBER, TEXT, TIME

# Quotes inside a quoted field are escaped by doubling. An unterminated field extends to the end of the line.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'

_PARSERS = {
    TEXT: lambda text: F.nullif(text, F.lit("")),
    NUMBER: parse_number,
    INTEGER: parse_whole_number,
    DATE: parse_date,
    TIME: parse_time,
}


def header_line(content: ColumnLike) -> Column:
    """Return a file's first line without the line terminator."""
    return F.split(content, r"\r?\n", 2)[0]


def data_lines(content: ColumnLike) -> Column:
    """Return a file's non-empty lines after the header. Supports LF and CRLF line endings."""
    body = F.coalesce(F.get(F.split(content, r"\n", 2), 1), F.lit(""))
    return F.array_remove(F.split(body, r"\r?\n"), "")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, f"^{_QUOTED_FIELD_PATTERN}", "$1"),
        F.lit('""'),
        F.lit('"'),
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def split_csv_line(line: ColumnLike) -> Column:
    """Split a CSV line into an array of strings. Only lines containing a quote use the slower regex extraction."""
    line = column(line)
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",((?:{_QUOTED_FIELD_PATTERN})?[^,]*+)"), 1
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def parse_csv_value(text: Column, data_type: DataType) -> Column:
    """Parse a field as `data_type`; null if missing, empty, unparseable or non-finite. Strings are not trimmed."""
    return _PARSERS[data_type](text)
