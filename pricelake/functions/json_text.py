"""Strict JSON decoding on top of `from_json`.

On its own `from_json` is too permissive for dead-letter validation: it ignores trailing content after
the first object and coerces numbers to strings when the schema expects a string.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType, VariantType

from pricelake.functions.frames import with_opaque_column
from pricelake.functions.numbers import finite_or_null, integer_or_null
from pricelake.functions.times import parse_date, parse_time
from pricelake.schemas import DATE, INTEGER, NUMBER, TEXT, TIME, record

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "fault",
}

# Sentinel field that marks the end of the input. Its name is random, so a producer cannot forge it.
_END = f"_{secrets.token_hex(8)}"
# Matches unquoted infinity literals that only Spark's parser accepts.
_NONSTANDARD_INFINITY_PATTERN = (
    r'(?s)^(?:"(?:[^"\\]++|\\.)*+"|[^"+-]++|\+(?!I)|-(?!INF))*+[+-]I'
)


def _wire_type(data_type: DataType) -> DataType:
    """Return the `from_json` read type. Strings and integers are read as variants to preserve their JSON type.

    The parser already rejects strings for a double, and only a string can represent a date or timestamp.
    """
    if isinstance(data_type, StructType):
        return record(**{field.name: _wire_type(field.dataType) for field in data_type})
    return {NUMBER: NUMBER, DATE: TEXT, TIME: TEXT}.get(data_type, VariantType())


def _parse_wrapped_json(text: Column, schema: StructType) -> Column:
    """Parse `text` in an array followed by a sentinel, which is reached only if there is no trailing content."""
    wrapped = F.concat(F.lit('{"items":['), text, F.lit(f',{{"{_END}":true}}]}}'))
    item_schema = _wire_type(schema).add(_END, BooleanType())
    return F.from_json(
        wrapped, record(items=ArrayType(item_schema), fault=TEXT), _JSON_OPTIONS
    )


def with_json_object(
    df: DataFrame, name: str, text: Column, schema: StructType
) -> DataFrame:
    """Add the struct column `name`, which is null unless `text` is exactly one JSON object.

    Read its fields with `json_value` or `json_string`.
    """

    def extract_single_object(parsed: Column) -> Column:
        items = parsed["items"]
        # A corrupt record is either a syntax error or just a type mismatch. Reparse those few rows to tell which.
        is_valid = F.when(parsed["fault"].isNull(), True).otherwise(
            _parse_wrapped_json(text, record())["fault"].isNull()
        )
        has_invalid_inf = (text.contains("+I") | text.contains("-INF")) & text.rlike(
            _NONSTANDARD_INFINITY_PATTERN
        )
        return F.when(
            (F.size(items) == 2) & F.get(items, 1)[_END] & is_valid & ~has_invalid_inf,
            F.get(items, 0),
        )

    # Transforming a single-element array binds the parsed value to a lambda variable, so it is parsed only once.
    return with_opaque_column(
        df,
        name,
        F.transform(F.array(_parse_wrapped_json(text, schema)), extract_single_object)[
            0
        ],
    )


def json_string(field: Column) -> Column:
    """Return the field's value if it is a JSON string, including an empty one; otherwise null."""
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))


def json_value(field: Column, data_type: DataType, keep_empty: bool = False) -> Column:
    """Convert the field to `data_type`; null if missing, mistyped, unparseable, non-finite or, by default, empty."""
    if data_type == NUMBER:
        return finite_or_null(field)
    if data_type == INTEGER:
        json_type = F.schema_of_variant(field)
        is_decimal = json_type.startswith("DECIMAL") | (json_type == "DOUBLE")
        return F.when(json_type == "BIGINT", field.try_cast("bigint")).when(
            is_decimal, integer_or_null(field)
        )
    if data_type == TEXT:
        return (
            json_string(field)
            if keep_empty
            else F.nullif(json_string(field), F.lit(""))
        )
    return {DATE: parse_date, TIME: parse_time}[data_type](field)
