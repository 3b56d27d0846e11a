"""Parse WARC files (ISO 28500), recovering valid records after corrupt data.

A file is a sequence of gzip members or uncompressed records. When one fails validation, the reader
resynchronizes at the next gzip signature or version line that starts a valid record. Skipped bytes
are reported as a gap, so records and gaps together cover the whole file.

A gzip member may contain any number of records, as with whole-file compression. If a member is
corrupt, the records before the corruption are recovered, provided each passes a digest check.
"""

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, islice, takewhile

import pyarrow as pa

RECORD_END = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_SIGNATURE = re.compile(re.escape(_GZIP_MAGIC))
_VERSION = re.compile(rb"WARC/\d\.\d\d?\r\n")
_RECORD_START = re.compile(_GZIP_SIGNATURE.pattern + b"|" + _VERSION.pattern)
_HEADER_END = re.compile(RECORD_END)
_DIGEST = re.compile(r"(md5|sha1|sha256|sha512):(.*)")
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[^\r\n]*\r\n")
_MAX_MARKER_BYTES = 16
_MAX_HEADER_BYTES = 4 << 20
_STEP, _BUFFER, _PAGE = 8 << 10, 1 << 20, 16 << 20


@dataclass(frozen=True)
class Record:
    """A WARC record and its file offsets. Compressed records use their gzip member's offsets.

    For a record recovered from a corrupt member, both offsets are the start of that member's gap.
    """

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The HTTP body with chunked encoding removed, or the whole block for non-HTTP records."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return self.block
        http_headers, _, body = self.block.partition(RECORD_END)
        return _decode_chunked(body) if _CHUNKED.search(http_headers) else body


@dataclass(frozen=True)
class Gap:
    """A quarantined byte range and the validation check that failed at its start."""

    start: int
    end: int
    fault: str


class _CorruptDataError(Exception):
    """Raised when validation fails. The message identifies the failed check."""


class _BufferedReader:
    """Random-access file reader backed by a single buffer."""

    def __init__(self, file: "pa.NativeFile | _Member"):
        self.size, self._file = file.size(), file
        self._start, self._buffer = 0, b""

    def read(self, start: int, size: int) -> bytes:
        end = min(start + size, self.size)
        if start < end and not self._start <= start <= end <= self._start + len(
            self._buffer
        ):
            read_size = min(max(size, _BUFFER), self.size - start)
            self._start, self._buffer = start, self._file.read_at(read_size, start)
        return (
            self._buffer[start - self._start : end - self._start]
            if start < end
            else b""
        )

    def find(self, mark: re.Pattern, start: int, end: int) -> int:
        """Return the offset of the next match of ``mark``, or ``end`` if there is none."""
        for offset in range(start, end, _STEP):
            if match := mark.search(self.read(offset, _STEP + _MAX_MARKER_BYTES)):
                return min(offset + match.start(), end)
        return end


class _GzipMemberReader:
    """File-like view of a gzip member, decompressed up to its ``end`` or first ``fault``.

    Only one page is cached. Other pages are decompressed again on demand from the decompressor
    state saved at the start of each page.
    """

    def __init__(self, source: _BufferedReader, start: int):
        self.end, self.fault = start, None
        self._source = source
        self._page_starts = [0]
        self._states = []
        decompressor = zlib.decompressobj(wbits=31)
        while not (decompressor.eof or self.fault):
            self._states.append((decompressor.copy(), self.end))
            self._page, self.end, self.fault = self._inflate(decompressor, self.end)
            self._page_starts.append(self.size() + len(self._page))
        self._held = len(self._states) - 1

    def size(self) -> int:
        return self._page_starts[-1]

    def read_at(self, size: int, start: int) -> bytes:
        content = bytearray()
        while len(content) < size:
            page_index = bisect_right(self._page_starts, start + len(content)) - 1
            if page_index != self._held:
                decompressor, offset = self._states[page_index]
                self._held, self._page = (
                    page_index,
                    self._inflate(decompressor.copy(), offset)[0],
                )
            page_offset = start + len(content) - self._page_starts[page_index]
            content += self._page[page_offset : page_offset + size - len(content)]
        return bytes(content)

    def _inflate(self, decompressor, offset: int) -> tuple[bytearray, int, str | None]:
        """Decompress one page and return it with the next file offset and an error code, if any."""
        page = bytearray()
        while len(page) < _PAGE and not decompressor.eof:
            if not (compressed := self._source.read(offset, _STEP)):
                return page, offset, "truncated"
            try:
                page += decompressor.decompress(compressed)
            except zlib.error:
                return page, offset, "bad_gzip"
            offset += len(compressed) - len(decompressor.unused_data)
        return page, offset, None


def recover_records(file: pa.NativeFile, max_bytes: int) -> Iterator[Record | Gap]:
    """Yield records and gaps in file order. Records larger than ``max_bytes`` become gaps."""
    return _scan(_BufferedReader(file), max_bytes, _RECORD_START)


def _scan(
    source: _BufferedReader, max_bytes: int, start_pattern: re.Pattern
) -> Iterator[Record | Gap]:
    offset = 0
    gap = None
    resync_pattern = start_pattern
    while offset < source.size:
        try:
            if (
                start_pattern is _RECORD_START
                and source.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            ):
                entries = _read_gzip_member(source, offset, max_bytes)
            else:
                entries = [_parse_record(source, offset, max_bytes)]
            for entry in entries:
                if gap:
                    yield replace(gap, end=offset)
                yield entry
                # A corrupt member may store a recovered record uncompressed; don't emit it twice.
                gap, resync_pattern = None, (
                    _GZIP_SIGNATURE if entry.end == offset else start_pattern
                )
            offset = entry.end
        except _CorruptDataError as error:
            gap = gap or Gap(offset, source.size, str(error))
            offset = source.find(resync_pattern, offset + 1, source.size)
    if gap:
        yield gap


def _read_gzip_member(
    source: _BufferedReader, start: int, max_bytes: int
) -> Iterator[Record | Gap]:
    """Yield a gzip member's entries. If it is corrupt, yield recoverable records and then raise."""
    member = _GzipMemberReader(source, start)
    entries = _scan(_BufferedReader(member), max_bytes, _VERSION)
    if member.fault:
        for record in takewhile(lambda entry: isinstance(entry, Record), entries):
            if _parse_block_digest(record.headers) and record.end < member.size():
                yield replace(record, start=start, end=start)
        raise _CorruptDataError(member.fault)
    # Gaps are never consecutive, so a member with records has one among its first two entries.
    first_entries = list(islice(entries, 2))
    if not any(isinstance(entry, Record) for entry in first_entries):
        raise _CorruptDataError(
            first_entries[0].fault if first_entries else "no_version_line"
        )
    yield from (
        replace(entry, start=start, end=member.end)
        for entry in chain(first_entries, entries)
    )


def _parse_record(source: _BufferedReader, start: int, max_bytes: int) -> Record:
    if not _VERSION.match(source.read(start, _MAX_MARKER_BYTES)):
        raise _CorruptDataError("no_version_line")
    limit = min(start + _MAX_HEADER_BYTES, source.size)
    header_end = source.find(_HEADER_END, start, limit)
    if header_end == limit:
        raise _CorruptDataError("truncated" if limit == source.size else "bad_header")
    headers = _parse_headers(source.read(start, header_end - start))
    block_start = header_end + len(RECORD_END)
    length = int(headers["content-length"])
    end = block_start + length + len(RECORD_END)
    if end > source.size or length > max_bytes:
        raise _CorruptDataError("truncated" if end > source.size else "too_large")
    block = source.read(block_start, length)
    if source.read(block_start + length, len(RECORD_END)) != RECORD_END:
        raise _CorruptDataError("bad_length")
    if (digest := _parse_block_digest(headers)) and not _digest_matches(
        block, *digest.groups()
    ):
        raise _CorruptDataError("bad_digest")
    return Record(start, end, headers, block)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the version line into a dict keyed by lowercase name.

    A duplicate type or ID field indicates a truncated record that runs into the next one's header.
    """
    lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = [line.partition(":") for line in lines]
    names = [name.lower() for name, _, _ in fields]
    headers = {name: value.strip() for name, (_, _, value) in zip(names, fields)}
    is_well_formed = all(colon for _, colon, _ in fields)
    is_single_record = names.count("warc-type") == names.count("warc-record-id") == 1
    has_length = re.fullmatch("[0-9]{1,18}", headers.get("content-length", ""))
    if not (is_well_formed and is_single_record and has_length):
        raise _CorruptDataError("bad_header")
    return headers


def _parse_block_digest(headers: dict[str, str]) -> re.Match | None:
    """Match the block digest's algorithm and value, or return None if missing or unsupported."""
    return _DIGEST.match(headers.get("warc-block-digest", "").lower())


def _digest_matches(block: bytes, algorithm: str, expected: str) -> bool:
    """Check the block against an expected digest encoded as hex or Base32."""
    digest = hashlib.new(algorithm, block).digest()
    return expected == digest.hex() or (
        expected.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
    )


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it is malformed or incomplete."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        chunks.append(body[size_match.end() : size_match.end() + size])
        offset = size_match.end() + size + len(b"\r\n")
    return body
