"""Price arithmetic and strict number parsing. These expressions never raise, with or without ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.functions.frames import ColumnLike, column

_DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+$"
_INTEGER_PATTERN = r"^\s*+[+-]?\d++\s*+$"

# Below this price, the integer arithmetic in `price_change_columns` fits in 64 bits.
_EXACT_PRICE_LIMIT = 1e12


def finite_or_null(value: ColumnLike) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    value = column(value)
    return F.when(F.abs(value) < math.inf, value)


def is_positive(value: ColumnLike) -> Column:
    """Check whether the value is finite and positive. Supports predicate pushdown to the Parquet scan."""
    value = column(value)
    return (value > 0) & (value < math.inf)


def positive_or_null(value: ColumnLike) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return F.when(is_positive(value), column(value))


def non_negative_or_zero(value: ColumnLike) -> Column:
    """Replace null and negative values with zero."""
    return F.greatest(value, F.lit(0))


def integer_divide(dividend: ColumnLike, divisor: Column | int) -> Column:
    """Perform exact 64-bit integer division, truncating towards zero."""
    return F.call_function("div", column(dividend), F.lit(divisor))


def percent_change(value: ColumnLike, base: ColumnLike) -> Column:
    """Return the unrounded percent change from `base`, or null if `base` is zero."""
    base = column(base)
    return F.try_divide(column(value) - base, base) * 100


def to_cents(price: ColumnLike) -> Column:
    """Convert a price to integer cents, rounding half away from zero in decimal: 1.005 becomes 101."""
    price = column(price)
    scaled = price * 100
    nearest = F.rint(scaled)
    # Decimal arithmetic is slow, so use it only for prices near a half-cent boundary.
    rounded = F.when(
        F.abs(scaled - nearest) < 0.4, nearest.try_cast("bigint")
    ).otherwise((price.try_cast("decimal(15,2)") * 100).cast("bigint"))
    return F.when(F.abs(price) < _EXACT_PRICE_LIMIT, rounded)


def price_change_columns(
    price: ColumnLike, prev_price: ColumnLike
) -> dict[str, Column]:
    """Return a tick's `change` and `percent_change` columns, both rounded to two decimal places.

    Using integer cents makes rounding ties exact and avoids negative zero. Extremely large prices
    would overflow that arithmetic and are rounded as doubles instead.
    """
    prev_cents = to_cents(prev_price)
    change_cents = to_cents(price) - prev_cents
    abs_bps = integer_divide(
        F.abs(change_cents) * 20_000 + F.abs(prev_cents),
        F.nullif(F.abs(prev_cents) * 2, F.lit(0)),
    )
    percent = (
        F.when((change_cents < 0) == (prev_cents < 0), abs_bps).otherwise(-abs_bps)
        / 100
    )

    prev_double = F.round(finite_or_null(prev_price), 2)
    change_double = F.round(finite_or_null(price), 2) - prev_double
    return {
        "change": F.coalesce(change_cents / 100, F.round(change_double, 2) + 0.0),
        "percent_change": F.coalesce(
            percent, F.round(F.try_divide(change_double, prev_double) * 100, 2) + 0.0
        ),
    }


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double. Formats that only a cast accepts, such as `1d`, return null."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a string with no decimal point or separators as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def integer_or_null(value: Column) -> Column:
    """Cast a whole number to a 64-bit integer: 1200.0 becomes 1200 and 1200.5 becomes null."""
    decimal_value = value.try_cast("decimal(38,18)")
    return F.when(
        decimal_value == F.floor(decimal_value), decimal_value.try_cast("bigint")
    )


def parse_whole_number(text: Column) -> Column:
    """Parse a whole number as a 64-bit integer, allowing decimal notation: some writers format 1200 as `1200.0`."""
    return F.coalesce(
        parse_integer(text), F.when(text.rlike(_DECIMAL_PATTERN), integer_or_null(text))
    )
