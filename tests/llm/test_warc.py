"""Test WARC package round trips and reading packages from other writers. All pages are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from pricelake.llm.warc_reader import read_archive_index, captured_pages, read_records
from pricelake.llm.warc_writer import write_packages
from pricelake.llm.zip_directory import member_blocks, zip_members
from pricelake.schemas import INTEGER, TEXT, record
from tests.llm.support import nulls_last, generate_text
from tests.support import assert_rows, frame

PAGE_SCHEMA = record(page_id=INTEGER, url=TEXT, html=TEXT)
PAGES = [
    *(
        (page_id, f"https://example.org/{page_id}", "<p>hot</p>" * 20)
        for page_id in range(400, 100, -1)
    ),
    (None, "https://example.org/no-id", "<p>hot</p>" * 20),
    *(
        (page_id, None, html)
        for page_id, html in enumerate(
            [None, "", "x" * 99, "x" * 99, "é" * 50, "é" * 50]
        )
    ),
    (
        10,
        "https://example.org/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00",
    ),
    (11, "", generate_text("page", 600_000)),
    *[(12, "https://example.org/twice", "the same row twice " * 10)] * 2,
    (13, "https://example.org/again", "the same row twice " * 10),
]


def expected_captures(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            (page[0] for page in pages if (page[2] or "") == (html or "")),
            key=nulls_last,
        )
        type_and_reference = (
            ("revisit", original_id)
            if len(payload) >= 100 and original_id != page_id
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), *type_and_reference


def test_pages_round_trip_with_large_payloads_deduplicated(
    spark, tmp_path, either_join
):
    archive_dir = tmp_path / "web archive 100%"
    pages = frame(spark, PAGE_SCHEMA, PAGES).withColumns(
        {name: F.lit(1) for name in ("text", "digest", "original")}
    )
    write_packages(pages.repartition(3), archive_dir, records_per_package=40)
    records = read_records(read_archive_index(spark, archive_dir), archive_dir)
    expected = list(expected_captures(PAGES))
    assert_rows(captured_pages(records), expected)
    expected_payloads = [
        ((page[2] or "").encode() * (row[3] == "response"),)
        for page, row in zip(PAGES, expected)
    ]
    assert_rows(records.select("payload"), expected_payloads)

    assert len(list(archive_dir.iterdir())) >= len(PAGES) / 40
    for package in map(zipfile.ZipFile, archive_dir.iterdir()):
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
            )


def test_reads_only_records_in_filtered_index(spark, tmp_path):
    write_packages(frame(spark, PAGE_SCHEMA, PAGES[:5]), tmp_path)
    records = read_records(
        read_archive_index(spark, tmp_path).filter("url = 'https://example.org/399'"),
        tmp_path,
    )
    assert_rows(captured_pages(records), [(399, None, None, "revisit", None)])


def test_empty_table_produces_empty_archive(spark, tmp_path):
    write_packages(frame(spark, PAGE_SCHEMA, []), tmp_path)
    assert captured_pages(
        read_records(read_archive_index(spark, tmp_path), tmp_path)
    ).isEmpty()


def make_zip(members, comment=b""):
    """Build ZIP bytes from a name-to-content mapping. Strings are deflated; bytes are stored uncompressed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, content in members.items():
            package.writestr(
                name,
                content,
                (
                    zipfile.ZIP_DEFLATED
                    if isinstance(content, str)
                    else zipfile.ZIP_STORED
                ),
            )
    return buffer.getvalue()


@pytest.mark.parametrize("zip64_from", [2**31, 100, 0])
@pytest.mark.parametrize(
    "comment", [b"", b"PK\x05\x06" * 16_000], ids=["plain", "misleading comment"]
)
def test_central_directory_locates_every_member(monkeypatch, zip64_from, comment):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    members = {
        "small": b"abc",
        "empty": b"",
        "päck/large": bytes(3_000_000),
        "deflated": generate_text("zip", 900),
        "z": b"z",
    }
    data = make_zip(members, comment)
    assert (b"PK\x06\x06" in data) == (zip64_from < 2**31)
    source = pa.BufferReader(data)
    actual = {
        member.name: b"".join(member_blocks(source, member))
        for member in zip_members(source)
    }
    assert actual == members | {"deflated": members["deflated"].encode()}
    assert list(zip_members(pa.BufferReader(make_zip({}, comment)))) == []


def make_external_warc_record(text):
    return f"WARC/1.0\r\nwarc-type: resource\r\nCONTENT-LENGTH:{len(text)}\r\n\r\n{text}\r\n\r\n".encode()


def make_index_line(filename, offset, length):
    return f"org,example)/ 2025 {json.dumps({'filename': filename, 'offset': str(offset), 'length': str(length)})}\n"


def test_reads_plain_and_gzipped_archives_and_indexes_from_zip64(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    plain = make_external_warc_record("plain")
    gzipped = gzip.compress(make_external_warc_record("packed"))
    lines = [
        make_index_line("b.warc.gz", offset, len(gzipped))
        for offset in (0, len(gzipped))
    ]
    members = {
        "archive/a.warc": make_external_warc_record("other") + plain,
        "archive/b.warc.gz": gzipped * 2,
        "indexes/a.cdxj": "!meta 0 {}\n"
        + make_index_line("a.warc", len(plain), len(plain)).strip(),
        "indexes/b.cdx.gz": b"".join(gzip.compress(line.encode()) for line in lines),
    }
    (tmp_path / "foreign.zip").write_bytes(make_zip(members))
    records = read_records(read_archive_index(spark, tmp_path), tmp_path).select(
        "record_type", "page_id", "payload"
    )
    assert_rows(
        records,
        [("resource", None, payload) for payload in (b"plain", b"packed", b"packed")],
    )


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (make_zip({"index.cdxj": ""})[:-5], "cut off"),
        (make_zip({"a.warc": b""}), "no index"),
        (
            make_zip(
                {"a.warc": "deflated", "index.cdxj": make_index_line("a.warc", 0, 8)}
            ),
            "not a stored member",
        ),
    ],
    ids=["cut off", "no index", "deflated archive"],
)
def test_error_names_package_that_does_not_support_range_reads(
    spark, tmp_path, content, message
):
    (tmp_path / "broken.wacz").write_bytes(content)
    with pytest.raises(PythonException, match=f"broken.wacz.*{message}"):
        read_archive_index(spark, tmp_path).count()
