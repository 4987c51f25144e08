"""Encode and parse WARC records (ISO 28500), either uncompressed or as one gzip member per record.

Headers are parsed eagerly and content blocks are decoded lazily. Like some crawlers, this module stores each member's
length in the gzip extra field ``sl``, so readers can seek past records they don't need. A member without that field
must be decompressed to find its end, but the output is discarded rather than buffered.
"""

import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"

# A gzip header with no timestamp, and an extra field that holds the member's compressed and uncompressed lengths.
_GZIP_HEADER = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_PAIR, _PAIR_BYTES = "<II", 8
_PREAMBLE_BYTES = len(_GZIP_HEADER) + len(_SKIP_FIELD) + _PAIR_BYTES

_HEADER_CHUNK_BYTES = 1 << 9
_BLOCK_CHUNK_BYTES = 1 << 14


def encode_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member at the given compression level, or uncompressed if ``level`` is zero."""
    if any("\r" in value or "\n" in value for value in headers.values()):
        raise ValueError("A WARC header cannot hold a line break")
    lines = [
        "WARC/1.1",
        *[f"{name}: {value}" for name, value in headers.items()],
        f"Content-Length: {len(block)}",
    ]
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    if not level:
        return record
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    lengths = struct.pack(
        _PAIR, _PREAMBLE_BYTES + len(compressed) + _PAIR_BYTES, len(record)
    )
    trailer = struct.pack(_PAIR, zlib.crc32(record), len(record))
    return b"".join([_GZIP_HEADER, _SKIP_FIELD, lengths, compressed, trailer])


def read_records(
    file: BinaryIO,
) -> Iterator[tuple[int, dict[str, str], Callable[[], bytes]]]:
    """Yield each record's offset, its headers keyed by lowercase name, and a callable that reads its block.

    The callable is only valid until the iterator advances. A corrupt or truncated record raises ``ValueError``.
    """
    offset = 0
    while preamble := file.read(_PREAMBLE_BYTES):
        record = _Record(file, offset, preamble)
        yield offset, record.headers, record.block
        offset = record.end()
        file.seek(offset - 1)
        if not file.read(1):
            raise ValueError("The last record is cut off")


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head and body."""
    head, _, body = block.partition(_BLANK_LINE)
    return head.decode("latin-1"), body


class _Record:
    def __init__(self, file: BinaryIO, offset: int, preamble: bytes):
        self._file = file
        self._offset = offset
        self._stated_end = None
        self._inflater = (
            zlib.decompressobj(16 + zlib.MAX_WBITS)
            if preamble.startswith(_GZIP_MAGIC)
            else None
        )
        if (
            self._inflater
            and len(preamble) == _PREAMBLE_BYTES
            and preamble.startswith(_SKIP_FIELD, len(_GZIP_HEADER))
        ):
            self._stated_end = offset + max(
                struct.unpack(_PAIR, preamble[-_PAIR_BYTES:])[0], _PREAMBLE_BYTES
            )
        file.seek(offset)
        self._decoded, search_start = bytearray(), 0
        while (header_end := self._decoded.find(_BLANK_LINE, search_start)) < 0:
            search_start = max(len(self._decoded) - len(_BLANK_LINE), 0)
            self._decoded += self._decode(_HEADER_CHUNK_BYTES)
            if not b"WARC/".startswith(self._decoded[:5]):
                raise ValueError(f"No record starts at byte {offset}")
        header_text = (
            self._decoded[:header_end]
            .decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
        )
        fields = (line.partition(":") for line in header_text.split("\r\n")[1:])
        self.headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        if not self.headers.get("content-length", "").isdecimal():
            raise ValueError(f"The record at byte {offset} states no length")
        self._block_start = header_end + len(_BLANK_LINE)
        self._block_end = self._block_start + int(self.headers["content-length"])

    def block(self) -> bytes:
        # Read a gzip member to the end so that its checksum is verified.
        while (
            len(self._decoded) < self._block_end
            or self._inflater
            and not self._inflater.eof
        ):
            self._decoded += self._decode(_BLOCK_CHUNK_BYTES)
            self._check_single(len(self._decoded))
        return bytes(self._decoded[self._block_start : self._block_end])

    def end(self) -> int:
        if not self._inflater:
            return self._offset + self._block_end + len(_BLANK_LINE)
        if self._stated_end:
            return self._stated_end
        decompressed_size = len(self._decoded)
        while not self._inflater.eof:
            decompressed_size += len(self._decode(_BLOCK_CHUNK_BYTES))
        self._check_single(decompressed_size)
        return self._file.tell() - len(self._inflater.unused_data)

    def _check_single(self, decompressed_size: int) -> None:
        if self._inflater and decompressed_size > self._block_end + len(_BLANK_LINE):
            raise ValueError(
                f"The gzip member at byte {self._offset} holds more than one record"
            )

    def _decode(self, chunk_size: int) -> bytes:
        chunk = self._file.read(chunk_size)
        if not chunk or self._inflater and self._inflater.eof:
            raise ValueError(f"The record at byte {self._offset} is cut off")
        try:
            return self._inflater.decompress(chunk) if self._inflater else chunk
        except zlib.error as error:
            raise ValueError(f"The record at byte {self._offset} is damaged") from error
