"""DataFrame helpers for building efficient query plans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str


def column(value: ColumnLike) -> Column:
    """Convert a column name or expression to a Column."""
    return F.col(value) if isinstance(value, str) else value


def with_opaque_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that Catalyst cannot inline, so it is evaluated once per row.

    With a plain `withColumn`, the expression is inlined into every filter that references the column.
    Generator output is never inlined.
    """
    return df.withColumn(name, F.explode_outer(F.array(expr)))


def join_group_values(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join per-group values onto `df` using null-safe join keys. `groups_df` must have one row per key.

    This replaces an unbounded window, which would process a hot key in a single task. The
    null-safe condition also gives each side its own shuffle, the plan shape that adaptive query
    execution needs to split a skewed partition. In a left join Spark never broadcasts `df`,
    which it otherwise does when heavily duplicated data compresses into small files.
    """
    groups_df = groups_df.withColumnsRenamed({key: f"_group_{key}" for key in keys})
    join_condition = [F.col(key).eqNullSafe(F.col(f"_group_{key}")) for key in keys]
    return df.join(groups_df, join_condition, how).drop(
        *(f"_group_{key}" for key in keys)
    )
