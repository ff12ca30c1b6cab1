"""Locate the members of a ZIP file with a few range reads (PKWARE APPNOTE, section 4.3)."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    mark: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def read(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.mark, offset) or len(data) - offset < self.size:
            raise ValueError("a ZIP record is damaged")
        return struct.unpack_from(self.layout, data, offset)


# ZIP record signatures, struct formats for the fields used here, and flags.
_EOCD = _RecordLayout(b"PK\x05\x06", "<4xH6xIIH")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<16xI20xQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")
_ZIP64_FIELD = 0x0001
_SEE_ZIP64 = 0xFFFFFFFF
_MAX_COMMENT = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800


class Member(NamedTuple):
    """A ZIP member's compression ``method``, data offset (``start``) and compressed ``size``."""

    name: str
    method: int
    start: int
    size: int


def iter_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members listed in the central directory. Raises ValueError for a corrupt file."""
    size, start = _locate_directory(file)
    directory, pos = file.read_at(size, start), 0
    while pos < size:
        fields = _CENTRAL_HEADER.read(directory, pos)
        (
            flags,
            method,
            compressed_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = fields
        extra_start = pos + _CENTRAL_HEADER.size + name_size
        name = directory[pos + _CENTRAL_HEADER.size : extra_start]
        name = name.decode("utf-8" if flags & _UTF8_NAME else "cp437")
        if flags & _ENCRYPTED:
            raise ValueError(f"the member {name} is encrypted")
        extra = directory[extra_start : extra_start + extra_size]
        _, compressed_size, header_offset = _resolve_zip64_values(
            [file_size, compressed_size, header_offset], extra
        )
        # The local header's extra fields may differ from the central one's, so it has to be read.
        local_field_sizes = _LOCAL_HEADER.read(
            file.read_at(_LOCAL_HEADER.size, header_offset)
        )
        yield Member(
            name,
            method,
            header_offset + _LOCAL_HEADER.size + sum(local_field_sizes),
            compressed_size,
        )
        pos = extra_start + extra_size + comment_size


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    tail_size = min(file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may contain the signature, so a valid record must also end exactly at EOF.
    pos = max(0, len(tail) - _EOCD.size + len(_EOCD.mark))
    while (pos := tail.rfind(_EOCD.mark, 0, pos)) >= 0:
        disk_number, size, start, comment_size = _EOCD.read(tail, pos)
        if pos + _EOCD.size + comment_size == len(tail):
            break
    else:
        raise ValueError("no ZIP directory was found")
    if pos >= _ZIP64_EOCD_LOCATOR.size and tail.startswith(
        _ZIP64_EOCD_LOCATOR.mark, pos - _ZIP64_EOCD_LOCATOR.size
    ):
        (eocd_offset,) = _ZIP64_EOCD_LOCATOR.read(tail, pos - _ZIP64_EOCD_LOCATOR.size)
        disk_number, size, start = _ZIP64_EOCD.read(
            file.read_at(_ZIP64_EOCD.size, eocd_offset)
        )
    if disk_number:
        raise ValueError("the ZIP file spans several disks")
    return size, start


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace each value that overflowed 32 bits with its value from the ZIP64 extra field."""
    overflow_count = values.count(_SEE_ZIP64)
    while overflow_count and len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_FIELD and len(extra) - 4 >= size >= 8 * overflow_count:
            zip64_values = iter(struct.unpack_from(f"<{overflow_count}Q", extra, 4))
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + size :]
    if overflow_count:
        raise ValueError("a ZIP64 field is missing")
    return values
