"""WARC record serialization and framing for Zstandard archives (``.warc.zst``).

An archive may start with a skippable frame containing the compression dictionary. Each record is
stored in a separate frame, so it can be decompressed given only its offset and that dictionary.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

# The sixteen magic numbers for skippable frames, one of which marks a dictionary frame.
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = struct.Struct("<II")

# Versions, required fields and field syntax defined by ISO 28500.
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_FIELD_NAME = re.compile(r"[!#$%&'*+.^_`|~0-9A-Za-z-]+")
_LINE_FOLDING = re.compile(r"\r\n[ \t]+")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_BLANK_LINE = b"\r\n\r\n"

_READ_BYTES = 1 << 14
_DICTIONARY_BYTES = 1 << 15
_TRAINING_BYTES = 1 << 19


class InvalidArchive(ValueError):
    """Raised when a frame or record is malformed."""


class Frame(NamedTuple):
    """A frame of ``size`` bytes at ``offset``, with decompressed ``content`` or an ``error``."""

    offset: int
    size: int | None
    content: bytes | None
    error: str | None = None


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC/1.1 record, adding its ``Content-Length`` header."""
    fields = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header_text = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}"
    return b"".join((header_text.encode(), _BLANK_LINE, block, _BLANK_LINE))


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Validate exactly one record and return its headers (keyed by lowercase name) and payload."""
    header_bytes, _, body = content.partition(_BLANK_LINE)
    headers = _parse_headers(header_bytes.decode(errors="replace"))
    length = headers["content-length"]
    if not (length.isascii() and length.isdigit()):
        raise InvalidArchive("content-length is not a number")
    if int(length) != len(body) - len(_BLANK_LINE) or not body.endswith(_BLANK_LINE):
        raise InvalidArchive("content-length does not match the frame")
    payload = block = body[: int(length)]
    if headers.get("content-type", "").lower().startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    _check_digest(headers, "warc-block-digest", block)
    # Revisit and segmented records lack the full payload, so its digest cannot be verified.
    if headers["warc-type"] != "revisit" and "warc-segment-number" not in headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def write_frames(stream: BinaryIO, records: Iterator[bytes], max_bytes: int) -> int:
    """Write records until they run out or ``max_bytes`` is reached, and return the record count.

    ``max_bytes`` is a soft limit. The compression dictionary is trained on the first records and
    omitted if there are too few samples.
    """
    samples = list(_until(records, _TRAINING_BYTES))
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, f=16
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        dict_bytes = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        stream.write(
            _SKIPPABLE_HEADER.pack(_DICTIONARY_MAGIC, len(dict_bytes)) + dict_bytes
        )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress
    frames = [compress(record) for record in samples]
    bytes_left = max_bytes - sum(map(len, frames))
    count = 0
    for count, frame in enumerate(
        chain(frames, _until(map(compress, records), bytes_left)), 1
    ):
        stream.write(frame)
    return count


def read_frames(stream: BinaryIO) -> Iterator[Frame]:
    """Yield an archive's record frames, stopping after a corrupt one since its end is unknown."""
    source = _PeekableStream(stream)
    decompressor = zstandard.ZstdDecompressor()
    while magic_bytes := source.peek(4):
        offset = source.offset
        magic = int.from_bytes(magic_bytes, "little")
        try:
            if magic not in _SKIPPABLE_MAGIC_RANGE:
                content = source.decode_frame(decompressor)
                yield Frame(offset, source.offset - offset, content)
                continue
            _, size = _SKIPPABLE_HEADER.unpack(source.take(_SKIPPABLE_HEADER.size))
            body = source.take(size)
            if magic == _DICTIONARY_MAGIC:
                if offset:
                    raise InvalidArchive("a dictionary frame is not the first frame")
                decompressor = zstandard.ZstdDecompressor(
                    dict_data=_load_dictionary(body)
                )
        except (InvalidArchive, zstandard.ZstdError) as exc:
            yield Frame(offset, None, None, str(exc))
            return


class _PeekableStream:
    """A stream wrapper that supports lookahead and tracks the number of bytes consumed."""

    def __init__(self, stream: BinaryIO) -> None:
        self.offset = 0
        self._stream = stream
        self._ahead = b""

    def peek(self, size: int) -> bytes:
        while len(self._ahead) < size and (chunk := self._stream.read(_READ_BYTES)):
            self._ahead += chunk
        return self._ahead[:size]

    def take(self, size: int) -> bytes:
        if len(data := self.peek(size)) < size:
            raise InvalidArchive("the archive ends inside a frame")
        self._ahead, self.offset = self._ahead[size:], self.offset + size
        return data

    def decode_frame(self, decompressor: zstandard.ZstdDecompressor) -> bytes:
        decoder, chunks = decompressor.decompressobj(), []
        while not decoder.eof:
            chunks.append(decoder.decompress(self.take(len(self._ahead) or 1)))
        self._ahead = decoder.unused_data + self._ahead
        self.offset -= len(decoder.unused_data)
        return b"".join(chunks)


def _load_dictionary(dict_bytes: bytes) -> zstandard.ZstdCompressionDict:
    if dict_bytes.startswith(zstandard.FRAME_HEADER):
        dict_bytes = zstandard.ZstdDecompressor().decompressobj().decompress(dict_bytes)
    return zstandard.ZstdCompressionDict(dict_bytes)


def _parse_headers(header_text: str) -> dict[str, str]:
    version, *lines = _LINE_FOLDING.sub(" ", header_text).split("\r\n")
    if version not in _VERSIONS:
        raise InvalidArchive("the record does not begin with a known WARC version")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not (colon and _FIELD_NAME.fullmatch(name)):
            raise InvalidArchive("a header line is not a named field")
        name, value = name.lower(), value.strip(" \t")
        if name in headers and name in _REQUIRED_FIELDS:
            raise InvalidArchive(f"{name} is repeated")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    requires_target = headers.get("warc-type") in _TYPES_WITH_TARGET
    for name in (
        (*_REQUIRED_FIELDS, "warc-target-uri") if requires_target else _REQUIRED_FIELDS
    ):
        if not headers.get(name):
            raise InvalidArchive(f"{name} is missing")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise InvalidArchive("warc-date is not a UTC timestamp")
    return headers


def _check_digest(headers: Mapping[str, str], field: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(field, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        base32 = base64.b32encode(digest).decode().lower().rstrip("=")
        if expected.rstrip("=") not in (base32, digest.hex()):
            raise InvalidArchive(f"{field} does not match")


def _until(chunks: Iterable[bytes], max_bytes: int) -> Iterator[bytes]:
    """Yield chunks until their total size reaches ``max_bytes``, without reading ahead."""
    chunks = iter(chunks)
    while max_bytes > 0 and (chunk := next(chunks, None)) is not None:
        max_bytes -= len(chunk)
        yield chunk
