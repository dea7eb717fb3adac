"""Locate the members of a ZIP file from its central directory, using a few range reads."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from trackside.errors import BadDataError

STORED, DEFLATED = 0, 8
READ_BYTES = 2**20


class _RecordLayout:
    def __init__(self, signature: bytes, fmt: str):
        self.signature = signature
        self._fields = fmt
        self.size = struct.calcsize(fmt)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise BadDataError("The ZIP directory is damaged.")
        return struct.unpack_from(self._fields, data, offset)


# Signature and struct format of each ZIP record type. Unused fields are skipped as padding.
_END = _RecordLayout(b"PK\x05\x06", "<10xHIIH")
_END64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_END64 = _RecordLayout(b"PK\x06\x06", "<32xQQQ")
_ENTRY = _RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")
_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800


class Member(NamedTuple):
    """A file in a ZIP package. ``size`` is its compressed size in bytes."""

    name: str
    method: int
    size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> list[Member]:
    """List the members of a package, using ZIP64 for packages over 4 GB or 65,535 members."""
    n_members, size, offset = _locate_central_directory(file)
    directory = file.read_at(size, offset)
    members = []
    pos = 0
    for _ in range(n_members):
        entry = _ENTRY.unpack(directory, pos)
        (
            flags,
            method,
            compressed_size,
            file_size,
            name_len,
            extra_len,
            comment_len,
            start,
        ) = entry
        pos += _ENTRY.size
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise BadDataError(f"The ZIP member {name} is encrypted.")
        extra = directory[pos + name_len : pos + name_len + extra_len]
        _, compressed_size, start = _resolve_zip64_fields(
            [file_size, compressed_size, start], extra
        )
        members.append(Member(name, method, compressed_size, start))
        pos += name_len + extra_len + comment_len
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data. Requires reading its variable-length local header."""
    fixed_size = _LOCAL_HEADER.size
    name_len, extra_len = _LOCAL_HEADER.unpack(
        file.read_at(fixed_size, member.header_offset)
    )
    return member.header_offset + fixed_size + name_len + extra_len


def read_range_chunks(file: pa.NativeFile, start: int, size: int) -> Iterator[bytes]:
    """Read a byte range in chunks of at most ``READ_BYTES``."""
    for offset in range(start, start + size, READ_BYTES):
        yield file.read_at(min(READ_BYTES, start + size - offset), offset)


def read_member_chunks(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Read the uncompressed content of a stored or deflated member in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise BadDataError(
            f"The ZIP member {member.name} uses compression {member.method}."
        )
    chunks = read_range_chunks(file, data_offset(file, member), member.size)
    if member.method == STORED:
        return chunks
    return map(zlib.decompressobj(-zlib.MAX_WBITS).decompress, chunks)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    signature = _END.signature
    locator_size = _END64_LOCATOR.size
    tail_size = min(file.size(), locator_size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature can also appear in a comment, so accept only a record whose comment ends at EOF.
    pos = max(len(tail) - _END.size + 1, -len(signature) + 1)
    while (pos := tail.rfind(signature, 0, pos + len(signature) - 1)) >= 0:
        *directory_info, comment_len = _END.unpack(tail, pos)
        if pos + _END.size + comment_len != len(tail):
            continue
        if pos >= locator_size and tail.startswith(
            _END64_LOCATOR.signature, pos - locator_size
        ):
            (end64_offset,) = _END64_LOCATOR.unpack(tail, pos - locator_size)
            return _END64.unpack(file.read_at(_END64.size, end64_offset))
        return tuple(directory_info)
    raise BadDataError(
        "There is no ZIP directory; the file is cut short or is no ZIP package."
    )


def _resolve_zip64_fields(fields: list[int], extra: bytes) -> list[int]:
    """Replace fields that overflowed 32 bits with successive values from the ZIP64 extra field."""
    while _ZIP64_SENTINEL in fields and len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{fields.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return [
                next(zip64_values) if field == _ZIP64_SENTINEL else field
                for field in fields
            ]
        extra = extra[4 + size :]
    return fields
