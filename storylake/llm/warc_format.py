"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

GZIP_MAGIC = b"\x1f\x8b"
COMPRESSION_LEVEL = 4
BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
CONTROL_CHARACTER_PATTERN = re.compile(r"[\x00-\x1f\x7f]")


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block, stripping the HTTP header if it is an HTTP message."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return self.block
        header_end = BLANK_LINE_PATTERN.search(self.block)
        return self.block[header_end.end() :] if header_end else b""


def pack_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record.

    Fields set to ``None`` are omitted, and control characters in field values are percent-encoded.
    """
    lines = [
        f"{name}: {CONTROL_CHARACTER_PATTERN.sub(lambda match: quote(match[0]), str(value))}"
        for name, value in fields.items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(
        header.encode() + block + b"\r\n\r\n", COMPRESSION_LEVEL, mtime=0
    )


def parse_records(file: BinaryIO) -> Iterator[Record]:
    """Yield records from a gzipped or uncompressed archive. Raises an error if it is corrupt."""
    stream = io.BufferedReader(file, 2**20)
    if stream.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        fields = _parse_fields(stream)
        length = int(fields.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError(f"Record {fields.get('warc-record-id')} is cut off")
        yield Record(fields, block)


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
    return fields
