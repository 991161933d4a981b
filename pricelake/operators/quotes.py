"""Parse vendor quote responses into ticks. All functions support batch and streaming DataFrames."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.frames import with_opaque_column
from pricelake.functions.json_text import json_string, with_json_object
from pricelake.functions.numbers import parse_integer, parse_number
from pricelake.schemas import TEXT, VENDOR_TICK, record

# The vendor's JSON keys for the envelope and for each tick field.
_ENVELOPE = "Global Quote"
_FIELDS = {
    "quoted_symbol": "01. symbol",
    "price": "05. price",
    "volumes": "06. volume",
    "change": "09. change",
    "percent_change": "10. change percent",
}
RESPONSE = record(**{_ENVELOPE: record(**dict.fromkeys(_FIELDS.values(), TEXT))})


def parse_quotes(payloads: DataFrame) -> DataFrame:
    """Add each response's typed fields, and a `reason` if it cannot be parsed into a tick."""
    response = F.col("_response")
    raw_fields = F.col("_texts")
    tick = F.col("_tick")
    envelope = response[_ENVELOPE]
    string_cols = (
        json_string(envelope[vendor_name]).alias(name)
        for name, vendor_name in _FIELDS.items()
    )
    typed_fields = F.struct(
        raw_fields["quoted_symbol"].alias("quoted_symbol"),
        parse_number(raw_fields["price"]).alias("price"),
        parse_integer(raw_fields["volumes"]).alias("volumes"),
        parse_number(raw_fields["change"]).alias("change"),
        parse_number(F.btrim(raw_fields["percent_change"], F.lit("%"))).alias(
            "percent_change"
        ),
    )
    reason = (
        F.when(F.coalesce("payload", F.lit("")) == "", "no_response")
        .when(response.isNull(), "bad_json")
        .when(envelope.isNull(), "no_envelope")
        .when(_has_missing_field(raw_fields), "missing_field")
        .when(_has_missing_field(tick), "not_a_number")
    )
    parsed = with_json_object(payloads, "_response", F.col("payload"), RESPONSE)
    parsed = with_opaque_column(
        with_opaque_column(parsed, "_texts", F.struct(*string_cols)),
        "_tick",
        typed_fields,
    )
    return parsed.select(*payloads.columns, "_tick.*", reason.alias("reason"))


def _has_missing_field(quote: Column) -> Column:
    return reduce(or_, (quote[name].isNull() for name in _FIELDS))


def filter_valid_quotes(payloads: DataFrame) -> DataFrame:
    """Return the responses that parse into a tick, with their typed fields."""
    return parse_quotes(payloads).filter(F.col("reason").isNull()).drop("reason")


def flatten_quotes(valid_quotes: DataFrame) -> DataFrame:
    """Convert valid responses to vendor ticks, with the requested symbol as `message_key`.

    The change fields are passed through from the vendor, and the timestamp is the fetch time.
    """
    source_cols = {"symbol": "quoted_symbol", "timestamp": "fetched_at"}
    fields = (
        F.col(source_cols.get(name, name)).alias(name) for name in VENDOR_TICK.names
    )
    return valid_quotes.select(F.col("symbol").alias("message_key"), *fields)


def filter_priced_quotes(payloads: DataFrame) -> DataFrame:
    """Return the responses with a positive price and a non-null volume, even if other fields are invalid."""
    priced_quotes = parse_quotes(payloads).filter(
        (F.col("price") > 0) & F.col("volumes").isNotNull()
    )
    return priced_quotes.select(
        "response_id", "symbol", "fetched_at", "price", F.col("volumes").alias("volume")
    )
