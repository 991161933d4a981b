"""Parse raw CSV text into typed rows, regardless of each file's columns and their order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelake.functions.csv_text import (
    split_csv_line,
    parse_csv_value,
    data_lines,
    header_line,
)
from pricelake.functions.frames import with_opaque_column

DAY_FOLDER_PATTERN = "/year=((?!0000)[0-9]{4})/month=([0-9]{1,2})/day=([0-9]{1,2})/"


def folder_date(path_col: str = "path") -> Column:
    """Parse the date from a path's `year=`, `month=` and `day=` partition directories; null if missing or invalid."""
    partition_path = F.regexp_substr(F.col(path_col), F.lit(DAY_FOLDER_PATTERN))
    return F.regexp_replace(partition_path, DAY_FOLDER_PATTERN, "$1-$2-$3").try_cast(
        "date"
    )


def with_file_metadata(files: DataFrame, schema: StructType) -> DataFrame:
    """Derive the partition date, column count and column positions once per file from its `path` and `header`."""
    header_names = F.col("_names")
    positions = F.array(
        *(F.array_position(header_names, name).cast("int") - 1 for name in schema.names)
    )
    with_metadata = with_opaque_column(
        files, "_names", split_csv_line("header")
    ).withColumns(
        {
            "folder_date": folder_date(),
            "_width": F.size(header_names),
            "_positions": positions,
        }
    )
    return with_metadata.drop("header", "_names")


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines, returning `path`, `folder_date`, the typed fields of `schema`, the raw `line` and a `reason`.

    A line is malformed, and gets a reason, if its field count differs from its header's.
    """
    fields = F.col("_fields")
    values = (
        parse_csv_value(
            F.get(fields, F.col("_positions")[index]), field.dataType
        ).alias(field.name)
        for index, field in enumerate(schema)
    )
    reason = F.when(F.size(fields) != F.col("_width"), "damaged_line").alias("reason")
    return with_opaque_column(lines, "_fields", split_csv_line("line")).select(
        "path", "folder_date", *values, "line", reason
    )


def sound_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed lines that have no rejection `reason`."""
    return lines.filter(F.col("reason").isNull()).drop("line", "reason")


def skipped_lines(lines: DataFrame) -> DataFrame:
    """Return the path, raw text and `reason` of each rejected line."""
    return lines.filter(F.col("reason").isNotNull()).select("path", "line", "reason")


def drop_valid_line_text(lines: DataFrame) -> DataFrame:
    """Keep the raw text of rejected lines only, which makes the DataFrame much smaller to cache."""
    return lines.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def layout_drift(files: DataFrame) -> DataFrame:
    """Report schema drift in archived files: file, line and malformed line counts per `zone` and exact header."""
    lines = F.col("_lines")
    with_lines = with_opaque_column(
        files.withColumn("header", header_line("content")),
        "_lines",
        data_lines("content"),
    )
    file_stats = with_opaque_column(
        with_lines, "_width", F.size(split_csv_line("header"))
    ).select(
        "zone",
        "header",
        "written_at",
        F.size(lines).alias("lines"),
        F.size(
            F.filter(
                lines, lambda line: F.size(split_csv_line(line)) != F.col("_width")
            )
        ).alias("damaged"),
        F.octet_length("content").alias("bytes"),
    )
    return file_stats.groupBy("zone", "header").agg(
        F.count("*").alias("files"),
        F.sum("lines").alias("data_lines"),
        F.sum("damaged").alias("damaged_lines"),
        F.count_if(F.col("lines") == 0).alias("files_without_data"),
        F.sum("bytes").alias("total_bytes"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
    )
