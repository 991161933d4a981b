"""Join each CSV line to its file's header, including for files that span multiple input splits.

Lines are LF-delimited. A CR before the LF or at the end of the file is stripped, as is a leading byte-order mark.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from pricelake.operators.raw_files import with_file_metadata
from pricelake.workspace import checkpoint_eagerly

LINE_OPTIONS = {"lineSep": "\n"}

_HEADER_SCHEMA = pa.schema(
    {"file_path": pa.string(), "first_line": pa.binary(), "copies": pa.int32()}
)
_MAX_BROADCAST_BYTES = 64 * 2**20


def attach_headers(
    text_df: DataFrame, path_col: Column, schema: StructType
) -> DataFrame:
    """Return the data lines of a text scan read with `LINE_OPTIONS`, joined to their headers for `parse_lines`.

    `path_col` is derived from `file_path`. Headers are extracted, without parsing, in a pass over each file's first split.
    """
    value = F.col("value")
    lines_df = text_df.select(
        "_metadata.file_path",
        (F.col("_metadata.file_block_start") == 0).alias("in_first_split"),
        F.when(value.endswith("\r"), F.left(value, F.length(value) - 1))
        .otherwise(value)
        .alias("line"),
    )
    first_splits_df = lines_df.where("in_first_split").selectExpr(
        "file_path", "binary(line) AS line"
    )
    first_lines_df = first_splits_df.mapInArrow(
        _extract_first_lines, from_arrow_schema(_HEADER_SCHEMA)
    )
    headers_df = first_lines_df.withColumns(
        {"path": path_col, "header": F.col("first_line").cast("string")}
    )
    files_df = checkpoint_eagerly(with_file_metadata(headers_df, schema))
    header_bytes = (
        files_df.selectExpr(
            "sum(octet_length(first_line) + 2 * octet_length(file_path))"
        ).first()[0]
        or 0
    )

    joined_df = lines_df.join(
        files_df.hint("broadcast" if header_bytes <= _MAX_BROADCAST_BYTES else "merge"),
        "file_path",
    )
    # A scan has no line numbers, so drop every first-split line that matches the header, then add back all but one.
    data_lines_df = joined_df.where(
        "NOT (in_first_split AND binary(line) = first_line)"
    ).drop("in_first_split")
    repeated_headers_df = files_df.withColumn(
        "line", F.expr("explode(array_repeat(string(first_line), copies - 1))")
    )
    return data_lines_df.unionByName(repeated_headers_df).where(F.col("line") != "")


def _extract_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each file's first line and its occurrence count. Input lines must be in scan order."""
    headers_by_path: dict[str, dict] = {}
    for batch in batches:
        runs = pc.run_end_encode(batch["file_path"])
        start = 0
        for file_path, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            lines, start = batch["line"][start:end], end
            header = headers_by_path.setdefault(
                file_path,
                {"file_path": file_path, "first_line": lines[0].as_py(), "copies": 0},
            )
            header["copies"] += pc.equal(lines, header["first_line"]).true_count
    yield pa.RecordBatch.from_pylist(list(headers_by_path.values()), _HEADER_SCHEMA)
