"""Parse individual WARC records (ISO 28500), stored uncompressed or as one gzip member each."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
GZIP_FORMAT = 31
READ_BYTES = 2**13

# Maps Hadoop S3A config keys to PyArrow S3FileSystem options.
S3_OPTIONS = {
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
}

VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
FIELD_LINE = re.compile(rb"([!-9;-~]+):([^\r\n]*)\r\n")


@dataclass(frozen=True, repr=False)
class Storage:
    """Filesystem access for tasks. Holds the session's S3 settings, which PyArrow does not pick up automatically."""

    s3_options: Mapping[str, str]

    @classmethod
    def of(cls, spark: SparkSession) -> Storage:
        """Create an instance from the session's Hadoop configuration."""
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        return cls(
            {
                option: value
                for key, option in S3_OPTIONS.items()
                if (value := hadoop_conf.get(key))
            }
        )

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a Spark-style URI to a PyArrow filesystem and path."""
        uri = re.sub("^s3[an]://", "s3://", uri)
        if uri.startswith("s3://") and self.s3_options:
            return fs.S3FileSystem(**self.s3_options), uri.removeprefix("s3://")
        return fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def _read_header(stream: BinaryIO) -> dict[str, str] | None:
    """Return header fields keyed by lowercase name, or None if the stream is not at the start of a valid header."""
    if not VERSION_LINE.fullmatch(stream.read(10)):
        return None
    fields, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        if field_match := FIELD_LINE.fullmatch(line):
            name = field_match[1].decode().lower()
            fields[name] = field_match[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            return None
    return (
        fields
        if re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
        else None
    )


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields, content block and end offset in the file."""

    fields: dict[str, str]
    block: bytes
    end: int

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP header stripped if it is an HTTP message."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def _read_uncompressed_record(
    stream: BinaryIO, stream_size: int, with_block: bool
) -> Record | None:
    if not (fields := _read_header(stream)):
        return None
    start = stream.tell()
    length = int(fields["content-length"])
    if start + length > stream_size:
        return None
    block = stream.read(length) if with_block else b""
    stream.seek(start + length)
    return (
        Record(fields, block, stream.tell())
        if stream.read(len(BLANK_LINE)) == BLANK_LINE
        else None
    )


class Archive(io.BufferedReader):
    """A random-access reader for a WARC archive."""

    def __init__(self, storage: Storage, uri: str) -> None:
        filesystem, path = storage.locate(uri)
        super().__init__(filesystem.open_input_file(path), 8 * READ_BYTES)
        self.size = self.raw.size()
        self.magic = (
            GZIP_MAGIC if self.read(len(GZIP_MAGIC)) == GZIP_MAGIC else PLAIN_MAGIC
        )

    def magic_offsets(self, start: int, end: int) -> list[int]:
        """Return the offsets in ``[start, end)`` where the magic bytes mark a possible record start."""
        self.seek(start)
        content = self.read(end - start + len(self.magic) - 1)
        return [
            start + match.start()
            for match in re.finditer(re.escape(self.magic), content)
        ]

    def record_at(self, offset: int, with_block: bool = True) -> Record | None:
        """Return the well-formed record at ``offset``, or None. It may be nested in another record's content block."""
        self.seek(offset)
        if self.magic == PLAIN_MAGIC:
            return _read_uncompressed_record(self, self.size, with_block)
        try:
            member = self._inflate_member()
        except zlib.error:
            return None
        record = _read_uncompressed_record(io.BytesIO(member), len(member), with_block)
        return record and Record(record.fields, record.block, self.tell())

    def _inflate_member(self) -> bytes:
        """Decompress the gzip member at the current offset. Return empty bytes early if it is not a single record."""
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        member = bytearray()
        expected_size = None
        while not decompressor.eof:
            if not (chunk := self.read(READ_BYTES)):
                return b""
            member += decompressor.decompress(chunk)
            if expected_size is None and (
                BLANK_LINE in member
                or not PLAIN_MAGIC.startswith(member[: len(PLAIN_MAGIC)])
            ):
                fields = _read_header(header := io.BytesIO(member))
                expected_size = (
                    header.tell() + int(fields["content-length"]) + len(BLANK_LINE)
                    if fields
                    else 0
                )
            if expected_size is not None and len(member) > expected_size:
                return b""
        self.seek(-len(decompressor.unused_data), io.SEEK_CUR)
        return bytes(member)
