"""Writes web pages as WARC 1.1 records in ZIP packages (WACZ), deduplicating identical payloads."""

import hashlib
import json
import string
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.corpus import (
    Batches,
    materialize_for_join,
    map_texts,
    create_output_dir,
)

_ARCHIVE_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_LEVEL = 1


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    records_per_package: int = 100_000,
) -> None:
    """Write a record for every row of `page_id`, `url` and `html` into `folder`, which must be new or empty.

    When pages share a payload of at least `min_revisit_bytes`, the one with the smallest id (nulls last) is written
    as a response and the others as revisit records. Rows identical in all three columns share a record id and are
    written once per occurrence. Null html becomes an empty payload, a missing URL becomes `about:blank`, and invalid
    URL characters are percent-encoded. Other columns are ignored. `captured_at` defaults to the current time.
    """
    output_folder = create_output_dir(pages.sparkSession, folder).for_tasks()
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)

    def write_partition(batches: Batches) -> Batches:
        captures = (capture for batch in batches for capture in batch.to_pylist())
        for file_index, first_capture in enumerate(captures):
            name = f"pages-{TaskContext.get().partitionId():08d}-{file_index:05d}.wacz"
            with output_folder.create(name) as stream:
                _write_package(
                    stream,
                    chain([first_capture], islice(captures, records_per_package - 1)),
                    capture_time,
                )
            yield pa.record_batch({"package": [name]})

    # Sort deterministically so that a retried task writes the same records to each package.
    captures = _prepare_captures(pages, min_revisit_bytes).sortWithinPartitions(
        "page_id", "record_id"
    )
    map_texts(captures, write_partition, "package string").write.format("noop").mode(
        "append"
    ).save()


def _prepare_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's payload as `text`, its `digest`, `record_id` and, for duplicates, the `original` record id."""
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("text")
    payloads = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), payload
    )
    with_digest = payloads.withColumn("digest", F.sha2("text", 256))
    captures = with_digest.withColumn(
        "record_id", F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    )
    original_id = F.min_by(
        "record_id", F.struct(F.isnull("page_id"), "page_id", "record_id")
    ).alias("original")
    dedup_candidates = captures.filter(F.length("text") >= min_revisit_bytes)
    digest_groups = dedup_candidates.groupBy("digest").agg(
        original_id, F.count("*").alias("pages")
    )
    return captures.join(
        materialize_for_join(digest_groups.filter("pages > 1").drop("pages")),
        "digest",
        "left",
    )


def _write_package(
    stream: pa.NativeFile, captures: Iterable[dict], capture_time: datetime
) -> None:
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    index_lines = []
    page_list = [{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}]

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for capture in captures:
            url = quote(capture["url"] or "about:blank", safe=string.punctuation)
            record = zlib.compress(
                _serialise_record(capture, url, date),
                _GZIP_LEVEL,
                wbits=16 + zlib.MAX_WBITS,
            )
            entry = {
                "url": url,
                "filename": _ARCHIVE_NAME,
                "offset": offset,
                "length": len(record),
            }
            index_lines.append(
                f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n".encode()
            )
            page_list.append({"url": url, "ts": date})
            offset += len(record)
            yield record

    with zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
        resources = [
            _add_member(package, f"archive/{_ARCHIVE_NAME}", generate_records()),
            _add_member(package, "indexes/index.cdxj", sorted(index_lines)),
            _add_member(
                package,
                "pages/pages.jsonl",
                (f"{json.dumps(page)}\n".encode() for page in page_list),
            ),
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        _add_member(package, "datapackage.json", [json.dumps(manifest).encode()])


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    digest, size = hashlib.sha256(), 0
    with package.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            digest.update(chunk)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _serialise_record(capture: dict, url: str, date: str) -> bytes:
    payload = capture["text"]
    is_revisit = capture["original"] not in (None, capture["record_id"])
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_headers.encode() + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_urn(capture["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _format_urn(capture["original"]) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{warc_header}\r\n".encode() + block + b"\r\n\r\n"


def _format_urn(md5_hex: str) -> str:
    return f"<{uuid.UUID(md5_hex, version=3).urn}>"


def _surt_key(url: str) -> str:
    """Return the SURT key for an index line, e.g. `org,example)/path` for `https://www.example.org/path`."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"
