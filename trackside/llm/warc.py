"""Read and write individual WARC 1.1 records, with optional per-record gzip compression."""

import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

from trackside.errors import BadDataError

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 4
_EMPTY_LINE = re.compile(rb"\r?\n\r?\n")


class Record(NamedTuple):
    """A WARC record: headers keyed by lowercase name, and the content block."""

    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The raw content block with any HTTP headers stripped."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return self.block
        return (
            self.block[match.end() :]
            if (match := _EMPTY_LINE.search(self.block))
            else b""
        )


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    return zlib.compress(header_text.encode() + block + b"\r\n\r\n", _GZIP_LEVEL, _GZIP)


def read_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Parse records from a byte stream that starts and ends on record boundaries."""
    stream = open_decompressed_stream(chunks)
    while version := stream.readline():
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise BadDataError("A WARC record does not begin where it should.")
        headers = _read_headers(stream)
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise BadDataError(
                f"The WARC record {headers.get('warc-record-id')} is cut short."
            )
        yield Record(headers, block)


def open_decompressed_stream(chunks: Iterable[bytes]) -> BinaryIO:
    """Wrap the chunks in a file-like object, decompressing them if they are gzipped."""
    chunks = filter(None, chunks)
    first_chunk = next(chunks, b"")
    chunks = chain([first_chunk], chunks)
    return io.BufferedReader(
        _ChunkReader(
            _gunzip_chunks(chunks) if first_chunk.startswith(_GZIP_MAGIC) else chunks
        )
    )


class _ChunkReader(io.RawIOBase):
    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        remaining = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def _gunzip_chunks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decoder = None
    for chunk in chunks:
        while chunk:
            decoder = decoder or zlib.decompressobj(_GZIP)
            try:
                yield decoder.decompress(chunk)
            except zlib.error as error:
                raise BadDataError(f"A gzip member is damaged: {error}") from error
            chunk, decoder = (
                (decoder.unused_data, None) if decoder.eof else (b"", decoder)
            )
    if decoder:
        raise BadDataError("A gzip member is cut short.")


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            headers[name] = f"{headers[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    return headers
