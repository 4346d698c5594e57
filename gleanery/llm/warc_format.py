"""WARC 1.1 records (ISO 28500) in Zstandard frames, per "Zstandard Compression for WARC Files 1.0" (IIPC).

An archive may begin with a skippable frame containing an optionally compressed dictionary. Each subsequent frame
holds one record, so a corrupt frame affects only that record.
"""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Magic numbers in on-disk byte order for a standard frame, the skippable dictionary frame, and any skippable frame.
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_DICTIONARY_FRAME_MAGIC = b"\x5d\x2a\x4d\x18"
_SKIPPABLE_MAGIC_PATTERN = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")

# Required header fields with their value patterns, and the record types that require a target URI.
_REQUIRED_FIELDS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<[A-Za-z][A-Za-z0-9+.-]*:\S+>"),
    "warc-date": re.compile(
        r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
    ),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
_TYPES_WITH_TARGET = {
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
}

_BLANK_LINE = b"\r\n\r\n"
_MAX_FRAME_HEADER_BYTES = 18
_RLE_BLOCK_TYPE = 1
_READ_BYTES = 2**20
# Feed the decompressor small chunks, since one compressed byte can expand to about 30,000 bytes.
_FEED_BYTES = 2**12


class CorruptRecordError(ValueError):
    """Raised when a frame or record is malformed. The message gives the reason."""


def sha1_base32(data: bytes) -> str:
    """Return the Base32 SHA-1 digest conventionally used in WARC files, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields set to None and adding the block's length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the skippable frame that stores the compression dictionary at the start of an archive."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return _DICTIONARY_FRAME_MAGIC + len(compressed).to_bytes(4, "little") + compressed


def split_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a WARC or HTTP message into its first line, header fields keyed by lowercase name, and body."""
    header, blank_line, body = message.partition(_BLANK_LINE)
    if not blank_line:
        raise CorruptRecordError("header does not end")
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\r\n")
    fields: dict[str, str] = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if not colon:
            raise CorruptRecordError("header line without a colon")
        name = name.strip().lower()
        fields[name] = (
            f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
        )
    return first_line, fields, body


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate a record's version, required fields, length and block digest, and return its fields and block."""
    version, fields, body = split_message(record)
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise CorruptRecordError("unknown version")
    for name, pattern in _REQUIRED_FIELDS.items():
        if not pattern.fullmatch(fields.get(name, "")):
            raise CorruptRecordError(f"missing or malformed {name}")
    if fields["warc-type"] in _TYPES_WITH_TARGET and not fields.get("warc-target-uri"):
        raise CorruptRecordError("missing warc-target-uri")
    length = int(fields["content-length"])
    if body[length:] != _BLANK_LINE:
        raise CorruptRecordError("content-length does not match the block")
    check_digest(fields, "warc-block-digest", body[:length])
    return fields, body[:length]


def check_digest(fields: Mapping[str, str], name: str, data: bytes) -> None:
    """Verify data against the Base32 or hex digest in the named field. Skip missing digests and unknown algorithms."""
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise CorruptRecordError(f"{name} does not match")


class FrameReader:
    """Reader for the frames of a seekable archive. Frame-aligned byte ranges can be read independently."""

    def __init__(self, file: BinaryIO, max_bytes: int):
        self._file, self._max_bytes = file, max_bytes
        self._window_start, self._window = 0, b""

    def between(
        self, start: int, stop: int
    ) -> Iterator[tuple[int, bytes | CorruptRecordError]]:
        """Yield ``(offset, content or error)`` for each frame in the range. ``start`` must be a frame boundary."""
        offset = start
        decompressor = zstandard.ZstdDecompressor()
        try:
            if self._read(0, 4) == _DICTIONARY_FRAME_MAGIC:
                decompressor = self._with_dictionary(8, self._stated_end(0))
        except (CorruptRecordError, zstandard.ZstdError) as error:
            if start == 0:
                yield 0, CorruptRecordError(str(error))
                offset = self._next_frame(1)
        while offset < stop and (magic := self._read(offset, 4)):
            try:
                if _SKIPPABLE_MAGIC_PATTERN.match(magic):
                    end = self._stated_end(offset)
                else:
                    content, end = self._decompress(offset, decompressor)
                    yield offset, content
            except (CorruptRecordError, zstandard.ZstdError) as error:
                yield offset, CorruptRecordError(str(error))
                end = self._next_frame(offset + 1)
            offset = end

    def cuts(self, min_split_bytes: int) -> Iterator[int]:
        """Yield frame offsets at least ``min_split_bytes`` apart, without decompressing any data.

        The scan follows the declared lengths, since searching for the magic number would also match inside payloads.
        """
        split_start = offset = 0
        while magic := self._read(offset, 4):
            if magic == _FRAME_MAGIC and offset - split_start >= min_split_bytes:
                yield (split_start := offset)
            try:
                offset = self._stated_end(offset)
            except (CorruptRecordError, zstandard.ZstdError):
                offset = self._next_frame(offset + 1)

    def _stated_end(self, offset: int) -> int:
        """Compute a frame's end offset from its frame header and block headers (RFC 8878)."""
        header = self._read(offset, _MAX_FRAME_HEADER_BYTES)
        if _SKIPPABLE_MAGIC_PATTERN.match(header):
            end = offset + 8 + int.from_bytes(header[4:8], "little")
        else:
            checksum_bytes = 4 * zstandard.get_frame_parameters(header).has_checksum
            end = offset + zstandard.frame_header_size(header)
            is_last = False
            while not is_last and self._read(end - 1, 1):
                block_header = int.from_bytes(self._read(end, 3), "little")
                is_last = block_header & 1
                block_type = block_header >> 1 & 3
                block_size = block_header >> 3
                end += 3 + (1 if block_type == _RLE_BLOCK_TYPE else block_size)
            end += checksum_bytes
        if not self._read(end - 1, 1):
            raise CorruptRecordError("frame is cut off")
        return end

    def _with_dictionary(self, start: int, end: int) -> zstandard.ZstdDecompressor:
        if end - start > self._max_bytes:
            raise CorruptRecordError("dictionary is too large")
        content = self._read(start, end - start)
        if content.startswith(_FRAME_MAGIC):
            content, _ = self._decompress(start, zstandard.ZstdDecompressor())
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))

    def _decompress(
        self, offset: int, decompressor: zstandard.ZstdDecompressor
    ) -> tuple[bytes, int]:
        decoder = decompressor.decompressobj()
        content = bytearray()
        while not decoder.eof:
            chunk = self._read(offset, _FEED_BYTES)
            if not chunk:
                raise CorruptRecordError("frame is cut off")
            content += decoder.decompress(chunk)
            offset += len(chunk)
            if len(content) > self._max_bytes:
                raise CorruptRecordError("record is too large")
        return bytes(content), offset - len(decoder.unused_data)

    def _next_frame(self, offset: int) -> int:
        while len(chunk := self._read(offset, _FEED_BYTES)) >= len(_FRAME_MAGIC):
            if _FRAME_MAGIC in chunk:
                return offset + chunk.index(_FRAME_MAGIC)
            offset += len(chunk) - len(_FRAME_MAGIC) + 1
        return offset + len(chunk)

    def _read(self, offset: int, size: int) -> bytes:
        if (
            not self._window_start
            <= offset
            <= self._window_start + len(self._window) - size
        ):
            self._window_start = self._file.seek(min(offset, self._file.seek(0, 2)))
            self._window = self._file.read(max(size, _READ_BYTES))
        return self._window[
            offset - self._window_start : offset - self._window_start + size
        ]
