"""Reads WARC records directly from ZIP packages (WACZ) by byte range, without extracting them.

`read_archive_index` loads the package indexes into a DataFrame, which can be filtered, for example by URL, before
`read_records` fetches the matching records. The records of one large package are distributed across many tasks.
"""

import gzip
import json
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricelake.functions.frames import join_group_values
from pricelake.llm.corpus import (
    Batches,
    checkpoint_and_free_shuffles,
    shuffle_partitions,
)
from pricelake.llm.zip_directory import STORED, data_offset, member_blocks, zip_members
from pricelake.sources.storage import Location
from pricelake.sources.task_files import TaskFolder

_INDEX_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "url": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

# Maps output columns to WARC header fields.
_HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "page_id": "warc-page-id",
    "refers_to_record": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_HEADER_FIELDS, pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)

_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_GZIP_MAGIC = b"\x1f\x8b"
_ENTRIES_PER_BATCH = 10_000
_READ_BYTES, _LARGEST_GAP = 2 * 2**20, 2**16


def read_archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return `package`, `url`, `offset` and `length` for each indexed record in a folder's `.wacz` and `.zip` files.

    Offsets are relative to the start of the package. If a package is truncated, has no index, or applies ZIP
    compression to its archives, the job fails with a `ValueError` naming that package.
    """
    location = Location(spark, str(folder))
    input_folder = location.for_tasks()

    def list_records(batches: Batches) -> Batches:
        names = (name for batch in batches for name in batch["name"].to_pylist())
        entries = (
            entry for name in names for entry in _read_index_entries(input_folder, name)
        )
        while entry_batch := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(entry_batch, _INDEX_SCHEMA)

    packages = location.file_names("*.{wacz,zip}").repartition(
        shuffle_partitions(spark)
    )
    return packages.mapInArrow(list_records, from_arrow_schema(_INDEX_SCHEMA))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the record for each index row, returning its WARC header fields as strings, `http_headers` and `payload`.

    Records may be uncompressed or individually gzipped. Nearby records are fetched in one request. Revisit records
    have an empty payload, and missing fields are null.
    """
    input_folder = Location(index.sparkSession, str(folder)).for_tasks()

    def read_partition(batches: Batches) -> Batches:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for package, package_entries in groupby(entries, itemgetter("package")):
            with input_folder.open(package) as source:
                for range_group in _coalesce_ranges(
                    (entry["offset"], entry["offset"] + entry["length"])
                    for entry in package_entries
                ):
                    base_offset = range_group[0][0]
                    data = source.read_at(
                        max(end for _, end in range_group) - base_offset, base_offset
                    )
                    records = [
                        _parse_record(data[start - base_offset : end - base_offset])
                        for start, end in range_group
                    ]
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    byte_ranges = checkpoint_and_free_shuffles(
        index.select("package", "offset", "length")
    )
    partitioned = byte_ranges.repartitionByRange(
        shuffle_partitions(index.sparkSession), "package", "offset"
    )
    return partitioned.sortWithinPartitions("package", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def captured_pages(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` per response or revisit.

    The size and SHA-256 are computed from the payload as read. A revisit inherits them from the response it
    references, whose page id is `refers_to`; all three are null if that response is not in `records`.
    """
    record_metadata = checkpoint_and_free_shuffles(
        records.selectExpr(
            "try_cast(page_id AS long) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "record_type",
            "if(record_type = 'revisit', refers_to_record, record_id) AS original",
        )
    )
    responses = record_metadata.where("record_type = 'response'")
    by_record = responses.groupBy("original", "payload_bytes", "payload_digest")
    originals = by_record.agg(F.min("page_id").alias("refers_to"))
    revisits = record_metadata.where("record_type = 'revisit'").select(
        "page_id", "record_type", "original"
    )
    resolved_revisits = join_group_values(
        revisits, originals.hint("merge"), ["original"]
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "original"
    )


def _read_index_entries(input_folder: TaskFolder, package: str) -> Iterator[dict]:
    with input_folder.open(package) as source:
        try:
            yield from (
                {"package": package, **entry}
                for entry in _resolve_index_entries(source)
            )
        except ValueError as error:
            raise ValueError(f"Cannot read {package}: {error}") from error


def _resolve_index_entries(source: pa.NativeFile) -> Iterator[dict]:
    members = list(zip_members(source))
    stored_archives = (
        member
        for member in members
        if member.name.endswith((".warc", ".warc.gz")) and member.method == STORED
    )
    archive_offsets = {
        PurePosixPath(member.name).name: data_offset(source, member)
        for member in stored_archives
    }
    indexes = [member for member in members if member.name.endswith(_INDEX_SUFFIXES)]
    if not indexes:
        raise ValueError("it has no index")
    for index in indexes:
        blocks = member_blocks(source, index)
        for line in _lines(
            _decompress_gzip(blocks) if index.name.endswith(".gz") else blocks
        ):
            if line.strip() and not line.startswith(b"!"):
                entry = json.loads(line.split(b" ", 2)[-1])
                if entry["filename"] not in archive_offsets:
                    raise ValueError(
                        f"its index names {entry['filename']}, which is not a stored member"
                    )
                offset = archive_offsets[entry["filename"]] + int(entry["offset"])
                yield {
                    "url": entry.get("url"),
                    "offset": offset,
                    "length": int(entry["length"]),
                }


def _decompress_gzip(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of one or more gzip members."""
    decompressor = None
    for block in blocks:
        while block:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            yield decompressor.decompress(block)
            block = decompressor.unused_data


def _lines(blocks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for block in blocks:
        *lines, partial_line = (partial_line + block).split(b"\n")
        yield from lines
    yield partial_line


def _coalesce_ranges(
    byte_ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted byte ranges that are close enough to fetch in a single request."""
    range_group = []
    for start, end in byte_ranges:
        if range_group and (
            start - range_group[-1][1] > _LARGEST_GAP
            or end - range_group[0][0] > _READ_BYTES
        ):
            yield range_group
            range_group = []
        range_group.append((start, end))
    yield range_group


def _parse_record(data: bytes) -> dict:
    warc_header, _, body = (
        gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data
    ).partition(b"\r\n\r\n")
    version, *lines = warc_header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or len(body) < int(fields["content-length"]):
        raise ValueError(
            "The index points at something that is not a whole WARC record"
        )
    block = body[: int(fields["content-length"])]
    http_headers = None
    if fields.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, block = block.partition(b"\r\n\r\n")
        http_headers = raw_http_headers.decode("latin-1")
    header_columns = {
        column: fields.get(name) for column, name in _HEADER_FIELDS.items()
    }
    return header_columns | {"http_headers": http_headers, "payload": block}
