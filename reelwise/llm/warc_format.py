"""Serialize and parse WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import re
import zlib
from collections.abc import Callable, Mapping

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
RECORD_END = b"\r\n\r\n"
PAGE_ID_FIELD = "X-Page-ID"

# Matches the version line, followed by header fields and their continuation lines.
_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n(?:(?:[\w.-]+:|[ \t])[^\r\n]*\r\n){0,1024}"
)
_INITIAL_READ_BYTES = 2048
_INFLATE_BYTES = 16 << 10

# read(size, offset) returns up to `size` bytes of a file, starting at `offset`.
RangeReader = Callable[[int, int], bytes]


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting header fields whose value is None."""
    fields = {**fields, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, RECORD_END])


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its header fields, keyed by lowercase name, and its content block."""
    header_end = _HEADER_PATTERN.match(record).end()
    return _fields(record[:header_end]), record[header_end + 2 : -len(RECORD_END)]


def plain_successor(read: RangeReader, offset: int) -> int | None:
    """Return the next record's offset, or None if no well-formed record starts at ``offset``."""
    size = _INITIAL_READ_BYTES
    while header := _HEADER_PATTERN.match(data := read(size, offset)):
        rest = data[header.end() :]
        if rest.startswith(b"\r\n"):
            length = _fields(header[0]).get("content-length", "")
            if not re.fullmatch("[0-9]{1,15}", length):
                return None
            end = offset + header.end() + 2 + int(length)
            return (
                end + len(RECORD_END)
                if read(len(RECORD_END), end) == RECORD_END
                else None
            )
        if b"\n" in rest or len(data) < size:
            return None
        size *= 4
    return None


def gzip_successor(read: RangeReader, offset: int) -> int | None:
    """Return the next member's offset, or None if no complete gzipped record is at ``offset``."""
    decompressor = zlib.decompressobj(wbits=31)
    prefix = b""
    while not decompressor.eof:
        data = read(_INFLATE_BYTES, offset)
        try:
            prefix = (prefix + decompressor.decompress(data))[: len(PLAIN_MAGIC)]
        except zlib.error:
            return None
        if not data or not PLAIN_MAGIC.startswith(prefix):
            return None
        offset += len(data)
    return offset - len(decompressor.unused_data) if prefix == PLAIN_MAGIC else None


def _fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:-1])
    return {name.lower(): value.strip(" \t") for name, _, value in lines}
