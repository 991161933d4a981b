"""Serialize rows to keyed JSON messages and back. All functions support batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelake.functions.json_text import json_value, with_json_object
from pricelake.functions.times import TEXT_FORMATS, parse_time, utc_date
from pricelake.schemas import ANY_TICK, DATE, STAMPED_BAR, TEXT, record

# The fields required to land a bar, and the rejection reason used when one is missing.
BAR_ROUTING = record(symbol=TEXT, batch_date=DATE)
_BAR_REJECT_REASONS = {"symbol": "no_symbol", "batch_date": "bad_batch_date"}


def encode_messages(
    df: DataFrame, layout: StructType, key: str = "symbol"
) -> DataFrame:
    """Encode each row as a `(key, value)` message. The JSON value preserves nulls and microseconds."""
    value = F.to_json(
        F.struct(*layout.names), {**TEXT_FORMATS, "ignoreNullFields": "false"}
    )
    return df.select(
        F.col(key).cast("binary").alias("key"), value.cast("binary").alias("value")
    )


def _utf8_text(col_name: str) -> Column:
    return F.try_validate_utf8(F.col(col_name).cast("string"))


def decode_messages(
    messages: DataFrame, layout: StructType, keep_empty: bool = False
) -> DataFrame:
    """Add `message_key`, the typed fields of `layout`, and a `reason` if the value is not a JSON object.

    Invalid fields become null and do not reject the message. Request only the fields you need, as the parser skips
    the rest. Empty keys and strings become null, as consumers expect, unless `keep_empty` is set.
    """
    key = _utf8_text("key")
    text = _utf8_text("value")
    body = F.col("_body")
    reason = (
        F.when(body.isNotNull(), None)
        .when(F.coalesce(F.octet_length("value"), F.lit(0)) == 0, "empty")
        .when(text.isNull(), "not_utf8")
        .otherwise("not_json_object")
    )
    return with_json_object(messages, "_body", text, layout).select(
        *messages.columns,
        (key if keep_empty else F.nullif(key, F.lit(""))).alias("message_key"),
        *(
            json_value(body[field.name], field.dataType, keep_empty).alias(field.name)
            for field in layout
        ),
        reason.alias("reason"),
    )


def decode_bars(messages: DataFrame, layout: StructType = STAMPED_BAR) -> DataFrame:
    """Decode bar messages, also rejecting those that lack a symbol or a batch date."""
    missing_reasons = (
        F.when(F.col(name).isNull(), reason)
        for name, reason in _BAR_REJECT_REASONS.items()
    )
    return decode_messages(messages, layout).withColumn(
        "reason", F.coalesce("reason", *missing_reasons)
    )


def recover_rejected_bars(messages: DataFrame) -> DataFrame:
    """Try to repair rejected bar messages, returning `seq`, a `recovered` flag and the bar fields if recovered.

    Invalid UTF-8 is decoded as Latin-1, and an array holding a single object is unwrapped. An invalid symbol falls
    back to the key, and an invalid batch date is derived from the batch ID. Values are never trimmed or completed.
    """
    text = F.coalesce(_utf8_text("value"), F.decode("value", "ISO-8859-1"))
    unwrapped = F.regexp_replace(
        text, r"(?s)^[ \t\r\n]*\[(.*)\][ \t\r\n]*\z", "$1"
    ).cast("binary")
    decoded = decode_messages(
        messages.select("seq", "key", unwrapped.alias("value")), STAMPED_BAR
    )
    pattern = r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\z"
    batch_time = parse_time(
        F.regexp_replace(
            F.regexp_extract("batch_id", pattern, 0), pattern, "$1-$2-$3 $4:$5:$6"
        )
    )
    repaired = decoded.withColumns(
        {
            "symbol": F.coalesce("symbol", "message_key"),
            "batch_date": F.coalesce("batch_date", utc_date(batch_time)),
        }
    )
    is_recovered = (
        F.col("reason").isNull()
        & F.col("symbol").isNotNull()
        & F.col("batch_date").isNotNull()
    )
    fields = (
        F.when(is_recovered, F.col(name)).alias(name) for name in STAMPED_BAR.names
    )
    return repaired.select("seq", is_recovered.alias("recovered"), *fields)


def decode_ticks(messages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Decode the tick messages of both feeds into a common schema."""
    return coalesce_volume_columns(decode_messages(messages, ANY_TICK, keep_empty))


def coalesce_volume_columns(ticks: DataFrame) -> DataFrame:
    """Coalesce the vendor feed's `volumes` column into `volume`."""
    volume_cols = [name for name in ("volume", "volumes") if name in ticks.columns]
    return ticks.withColumn("volume", F.coalesce(*volume_cols)).drop("volumes")


def split_malformed(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded messages into valid rows and rejected rows with their `reason`."""
    return decoded.filter(F.col("reason").isNull()).drop("reason"), decoded.filter(
        F.col("reason").isNotNull()
    )


def filter_identified_ticks(decoded: DataFrame) -> DataFrame:
    """Return the decoded ticks with a non-null symbol and timestamp."""
    return decoded.filter(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
