"""Test WARC round trips and record recovery from deliberately corrupted archives."""

import base64
import gzip
import hashlib
import random
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest

from staylake.llm import warc, warc_records
from staylake.llm.warc_records import Gap, Record, recover_records
from tests.llm.corpora import make_df, assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    random.Random(n).randbytes(size) for n, size in enumerate([0, 40, 20_000, 300, 7])
]


def plain(record_id, block):
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:{record_id}>\r\n"
        f"WARC-Block-Digest: sha1:{digest}\r\nContent-Length:\r\n {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def read(content, max_bytes=1 << 20):
    entries = list(recover_records(pa.BufferReader(content), max_bytes))
    blocks = [entry.block for entry in entries if isinstance(entry, Record)]
    return entries, blocks, [entry for entry in entries if isinstance(entry, Gap)]


@pytest.mark.parametrize("wrap", [bytes, gzip.compress])
def test_corrupt_record_does_not_affect_other_records(wrap):
    rng = random.Random(0)
    records = [wrap(plain(n, block)) for n, block in enumerate(BLOCKS)]
    assert read(b"".join(records))[1:] == (BLOCKS, [])
    for _ in range(400):
        index = rng.randrange(len(records))
        offset = rng.randrange(len(records[index]))
        tail = rng.choice([b"", records[index][offset:], records[index][offset + 3 :]])
        corrupted = records[index][:offset] + rng.randbytes(rng.choice([0, 3])) + tail
        content = b"".join([*records[:index], corrupted, *records[index + 1 :]])
        entries, blocks, _ = read(content)
        assert blocks in (BLOCKS, BLOCKS[:index] + BLOCKS[index + 1 :])
        assert (entries[0].start, entries[-1].end) == (0, len(content))
        assert all(
            previous.end == current.start for previous, current in pairwise(entries)
        )


def test_gaps_report_byte_range_and_failure_reason():
    valid = plain(0, b"fine")
    corrupted = valid.replace(b"fine", b"fone")
    oversized = plain(1, bytes(999))
    parts = [b"junk", valid, corrupted, valid, oversized, valid, valid[:-9]]
    offsets = list(accumulate(map(len, parts), initial=0))
    faults = ["no_version_line", "bad_digest", "too_large", "truncated"]
    expected = [Gap(*gap) for gap in zip(offsets[::2], offsets[1::2], faults)]
    assert read(b"".join(parts), max_bytes=500)[1:] == ([b"fine"] * 3, expected)


def test_reads_multiple_records_from_one_gzip_member():
    assert read(gzip.compress(plain(0, b"a") + plain(1, b"b")))[1:] == (
        [b"a", b"b"],
        [],
    )


@pytest.fixture
def many_blocks(monkeypatch):
    """Shrink the reader's page and buffer sizes and return record blocks spanning about 12 pages."""
    monkeypatch.setattr(warc_records, "_PAGE", 50_000)
    monkeypatch.setattr(warc_records, "_BUFFER", 20_000)
    return [random.Random(n).randbytes(1000).hex().encode() for n in range(300)]


def test_single_member_gzip_file_may_exceed_max_record_size(many_blocks):
    records = [plain(*indexed_block) for indexed_block in enumerate(many_blocks)]
    records[100] = records[100].replace(b" 2000\r\n", b" 99000\r\n")
    _, blocks, gaps = read(gzip.compress(b"".join(records)), max_bytes=100_000)
    assert blocks == many_blocks[:100] + many_blocks[101:]
    assert [gap.fault for gap in gaps] == ["bad_length"]


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("later", [[], [b"later"]])
def test_records_before_gzip_member_truncation_are_recovered_once(
    many_blocks, level, later
):
    compressed = gzip.compress(
        b"".join(plain(*indexed_block) for indexed_block in enumerate(many_blocks)),
        level,
    )
    truncate_at = len(compressed) // 2
    _, blocks, gaps = read(
        compressed[:truncate_at] + b"".join(gzip.compress(plain(0, b)) for b in later)
    )
    num_recovered = len(blocks) - len(later)
    assert 140 <= num_recovered <= 150 and blocks == many_blocks[:num_recovered] + later
    assert [(gap.start, gap.end) for gap in gaps] == [(0, truncate_at)]


def test_records_without_digest_are_not_recovered_from_truncated_member(many_blocks):
    content = b"".join(
        plain(*indexed_block) for indexed_block in enumerate(many_blocks)
    )
    truncated = gzip.compress(content.replace(b"WARC-Block-Digest", b"Other"))[:-5000]
    assert read(truncated)[0] == [Gap(0, len(truncated), "truncated")]


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (b"3\r\nabc\r\nA;x=1\r\n01234\r\n789\r\n0\r\n\r\n", b"abc01234\r\n789"),
        (b"face it\r\nalready joined", b"face it\r\nalready joined"),
    ],
)
def test_decodes_chunked_http_response(body, payload):
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + body
    assert Record(0, 0, {"content-type": "application/http"}, block).payload == payload


def test_round_trip_preserves_pages_and_stores_duplicate_payloads_as_revisits(
    spark, tmp_path
):
    long_html = "é" * 50
    short_html = "x" * 99
    adversarial_html = "\r\n\r\nWARC/1.1\r\n\x00" * 100_000
    pages = [
        (5, "u", long_html),
        (3, None, long_html),
        (None, "v", long_html),
        (3, None, long_html),
        (1, "u", short_html),
    ]
    pages += [
        (2, "u", short_html),
        (6, "a\r\nWARC-Type: b", adversarial_html),
        (7, "", None),
        (8, "ü", ""),
    ]
    files_df = warc.write_warc(
        make_df(spark, pages, PAGES_SCHEMA), str(tmp_path / "new one"), file_bytes=500
    )
    entries_df = warc.read_warc(warc.list_archives(spark, str(tmp_path)))
    rows = warc.resolve_revisits(warc.select_captures(entries_df), "payload").collect()
    actual = [
        (row.page_id, row.payload.decode(), row.record_type, row.refers_to)
        for row in rows
    ]
    expected_revisits = {5: ("revisit", 3), None: ("revisit", 3)}
    assert_same_rows(
        actual,
        (
            (n, html or "", *expected_revisits.get(n, ("response", None)))
            for n, _, html in pages
        ),
    )
    assert files_df.count() > 3 and entries_df.filter("fault IS NOT NULL").isEmpty()


def test_corrupt_file_yields_intact_records_and_reports_gap(spark, tmp_path):
    pages_df = make_df(
        spark, [(n, "u", f"page {n}") for n in range(5)], PAGES_SCHEMA, partitions=1
    )
    files_df = warc.write_warc(pages_df, str(tmp_path / "archive"))
    (archive_path,) = tmp_path.glob("archive/*.warc.gz")
    archive_path.write_bytes(archive_path.read_bytes()[50:])
    entries_df = warc.read_warc(files_df)
    assert sorted(
        row.page_id for row in warc.select_captures(entries_df).collect()
    ) == [1, 2, 3, 4]
    assert_same_rows(
        entries_df.select("start", "fault").dropna().collect(), [(0, "no_version_line")]
    )
