"""Serialization and streaming parsing of WARC 1.1 records stored as gzip members."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

READ_BYTES = 16 * 1024
# Maximum output size of one decompression step, regardless of compression ratio.
INFLATE_BYTES = 1024 * 1024
MAX_HEADER_BYTES = 16 * 1024 * 1024
COMPRESSION_LEVEL = 3

_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class WarcRecord(NamedTuple):
    """A parsed record with lowercase field names. `fault` holds the error message, if any."""

    offset: int
    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes | None
    fault: str | None


class _MalformedRecordError(ValueError):
    """Raised when the input is not a complete, well-formed record."""


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record, adding its length and block digest and omitting null fields."""
    framing = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in (fields | framing).items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_WINDOW)
    return (
        compressor.compress(_BLANK_LINE.join([header, block, b""])) + compressor.flush()
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield an archive's records in order, holding only one in memory at a time.

    A corrupt member yields a record with only `offset` and `fault` set. Reading resumes at the next
    gzip header after that offset, so the stream must be seekable.
    """
    reader = _GzipMemberReader(stream)
    while reader.start_next():
        try:
            while not reader.at_end():
                fields, block = _read_header_and_block(reader)
                # Read ahead so zlib checks the member's CRC before the record is yielded.
                reader.at_end()
                yield _build_verified_record(reader.offset, fields, block)
        except (zlib.error, _MalformedRecordError) as error:
            yield WarcRecord(reader.offset, {}, {}, None, str(error))
            reader.skip_damage()


class _GzipMemberReader:
    """Reads consecutive gzip members, decompressing incrementally on demand."""

    def __init__(self, stream: BinaryIO):
        self.offset = 0
        self._stream = stream
        self._input = b""
        self._output = bytearray()
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)

    def start_next(self) -> bool:
        self._input = self._input or self._stream.read(READ_BYTES)
        self.offset = self._stream.tell() - len(self._input)
        self._output.clear()
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)
        return bool(self._input)

    def at_end(self) -> bool:
        while not self._output and not self._inflater.eof:
            self._inflate()
        return not self._output

    def read(self, size: int) -> bytes:
        while len(self._output) < size:
            self._inflate()
        content = bytes(self._output[:size])
        del self._output[:size]
        return content

    def read_header(self) -> bytes:
        while (end := self._output.find(_BLANK_LINE)) < 0:
            if len(self._output) > MAX_HEADER_BYTES:
                raise _MalformedRecordError("the header has no end")
            self._inflate()
        return self.read(end + len(_BLANK_LINE))

    def skip_damage(self) -> None:
        self._stream.seek(self.offset + 1)
        window = self._input = b""
        while chunk := self._stream.read(READ_BYTES):
            window = window[1 - len(_GZIP_MAGIC) :] + chunk
            if (start := window.find(_GZIP_MAGIC)) >= 0:
                self._input = window[start:]
                return

    def _inflate(self) -> None:
        inflater = self._inflater
        if inflater.eof:
            raise _MalformedRecordError("the gzip member ends inside its record")
        compressed = self._input or self._stream.read(READ_BYTES)
        decompressed = inflater.decompress(compressed, INFLATE_BYTES)
        if not (compressed or decompressed or inflater.eof):
            raise _MalformedRecordError("the file ends inside a gzip member")
        self._output += decompressed
        self._input = inflater.unused_data if inflater.eof else inflater.unconsumed_tail


def _read_header_and_block(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    header = reader.read_header()
    fields = _parse_header_fields(header)
    length = parse_int64(fields.get("content-length"))
    if not header.startswith(b"WARC/") or length is None or length < 0:
        raise _MalformedRecordError("no WARC header with a Content-Length")
    block = reader.read(length)
    if reader.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _MalformedRecordError(
            "the record doesn't end where its Content-Length says"
        )
    return fields, block


def parse_int64(value: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if missing, invalid or out of range."""
    try:
        number = int(value)
    except (TypeError, ValueError):
        return None
    return number if -(2**63) <= number < 2**63 else None


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line, unfolding indented continuation lines."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {
        name.strip().lower(): value.strip() for name, colon, value in pairs if colon
    }


def _build_verified_record(
    offset: int, fields: dict[str, str], block: bytes
) -> WarcRecord:
    http_fields, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
        http_fields = _parse_header_fields(http_header)

    # Revisit and truncated records lack the full payload, so its digest can't be verified.
    has_payload = (
        fields.get("warc-type") != "revisit" and "warc-truncated" not in fields
    )
    error = _check_digest("block", fields.get("warc-block-digest"), block)
    if has_payload and not error:
        error = _check_digest("payload", fields.get("warc-payload-digest"), payload)
    return WarcRecord(offset, fields, http_fields, payload, error)


def _check_digest(part: str, expected: str | None, content: bytes) -> str | None:
    if expected is None:
        return None
    algorithm, _, value = expected.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return f"the {part} digest has an unknown algorithm"
    digest = hashlib.new(algorithm, content).digest()
    encoded_digests = (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
    return (
        None
        if value.rstrip("=") in encoded_digests
        else f"the {part} digest doesn't match"
    )
