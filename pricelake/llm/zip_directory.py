"""Locate the members of a ZIP or ZIP64 archive with a few range reads, without extracting it."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signature and struct format for the fixed-size part of each ZIP record. Unused fields are skipped with `x`.
_END = b"PK\x05\x06", "<12xIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<8xQ4x"
_ZIP64_END = b"PK\x06\x06", "<40xQQ"
_CENTRAL_HEADER = b"PK\x01\x02", "<10xH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<26xHH"

_ZIP64_EXTRA, _SEE_ZIP64 = 1, 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_READ_BYTES = 2**20


class ZipMember(NamedTuple):
    """A central directory entry. `size` is the compressed size in bytes."""

    name: str
    method: int
    size: int
    header_offset: int


def zip_members(source: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the central directory entries. Raise `ValueError` if the file is not a complete ZIP archive."""
    directory = source.read_at(*_directory_range(source))
    pos = 0
    while pos < len(directory):
        header = _unpack(_CENTRAL_HEADER, directory, pos)
        method, size, uncompressed_size, name_len, extra_len, comment_len, offset = (
            header
        )
        name_start = pos + _record_size(_CENTRAL_HEADER)
        extra_start = name_start + name_len
        _, size, offset = _apply_zip64_extra(
            [uncompressed_size, size, offset],
            directory[extra_start : extra_start + extra_len],
        )
        yield ZipMember(
            directory[name_start:extra_start].decode(errors="replace"),
            method,
            size,
            offset,
        )
        pos = extra_start + extra_len + comment_len


def data_offset(source: pa.NativeFile, member: ZipMember) -> int:
    """Return the offset of a member's data. Its local header may differ in length from its directory entry."""
    name_len, extra_len = _unpack(
        _LOCAL_HEADER, source.read_at(_record_size(_LOCAL_HEADER), member.header_offset)
    )
    return member.header_offset + _record_size(_LOCAL_HEADER) + name_len + extra_len


def member_blocks(source: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the uncompressed content of a stored or deflated member in blocks."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} is compressed by the unsupported method {member.method}"
        )
    start = data_offset(source, member)
    end = start + member.size
    blocks = (
        source.read_at(min(_READ_BYTES, end - offset), offset)
        for offset in range(start, end, _READ_BYTES)
    )
    return (
        blocks
        if member.method == STORED
        else map(zlib.decompressobj(-zlib.MAX_WBITS).decompress, blocks)
    )


def _directory_range(source: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    tail_len = min(
        source.size(),
        _record_size(_ZIP64_LOCATOR) + _record_size(_END) + _MAX_COMMENT_BYTES,
    )
    tail = source.read_at(tail_len, source.size() - tail_len)
    end_record_pos = _find_end_record(tail)
    locator_pos = end_record_pos - _record_size(_ZIP64_LOCATOR)
    if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_pos):
        return _unpack(
            _ZIP64_END,
            source.read_at(
                _record_size(_ZIP64_END), *_unpack(_ZIP64_LOCATOR, tail, locator_pos)
            ),
        )
    return _unpack(_END, tail, end_record_pos)[:2]


def _find_end_record(tail: bytes) -> int:
    """Return the offset of the end of central directory (EOCD) record in `tail`.

    The archive comment may contain the signature, so only accept a record whose comment ends exactly at EOF.
    """
    pos = len(tail) - _record_size(_END) + 1
    while pos > 0 and (pos := tail.rfind(_END[0], 0, pos + len(_END[0]) - 1)) >= 0:
        if pos + _record_size(_END) + _unpack(_END, tail, pos)[2] == len(tail):
            return pos
    raise ValueError("Not a ZIP file, or one that was cut off")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace fields that overflowed 32 bits with the values from the ZIP64 extra field, in order."""
    while _SEE_ZIP64 in values and len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + length :]
    return values


def _record_size(record_spec: tuple[bytes, str]) -> int:
    return struct.calcsize(record_spec[1])


def _unpack(
    record_spec: tuple[bytes, str], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, struct_format = record_spec
    if not data.startswith(signature, offset) or len(data) < offset + _record_size(
        record_spec
    ):
        raise ValueError(
            f"Damaged ZIP file: expected a record that starts with {signature!r}"
        )
    return struct.unpack_from(struct_format, data, offset)
