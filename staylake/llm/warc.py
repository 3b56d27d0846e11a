"""Write web pages to deduplicated WARC archives and read potentially corrupt archives."""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.sql import aliased_columns
from staylake.llm.corpus import coalesce_text
from staylake.llm.files import new_file, open_file
from staylake.llm.tasks import BLOCK_BYTES, Batches, Columns, blocks, map_batches
from staylake.llm.warc_records import RECORD_END, Gap, Record, recover_records
from staylake.operators.joins import lookup
from staylake.sources.folders import Scratch, create_new_folder

# Custom header for the page ID, and the standard WARC revisit profile for duplicate payloads.
PAGE_ID = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_ENTRY_SCHEMA = "file string, start long, end long, fault string, headers map<string, string>, payload binary"


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID (nulls
    last) becomes the response record and the others become revisit records. Rows that match on all
    three columns produce identical records. Null HTML is written as an empty payload and a null URL
    as ``about:blank``. Each record is a separate gzip member compressed at ``level``, with the
    timestamp ``captured_at`` (default: now).

    Returns the manifest of each ``file`` and its ``records`` count, also saved under ``manifest``.
    """
    spark = pages.sparkSession
    folder = create_new_folder(spark, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = coalesce_text("html").cast("binary").alias("payload")
    records = (
        pages.select(
            F.col("page_id").cast("long"), F.col("url").cast("string"), payload
        )
        .selectExpr("*", "sha2(payload, 256) AS digest")
        .selectExpr("*", "md5(to_json(struct(page_id, url, digest))) AS id")
    )
    duplicate_digests = (
        records.filter(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(
            *aliased_columns(
                copies="count(*)",
                original="min(struct(page_id IS NULL, page_id, url, id))",
            )
        )
        .filter("copies > 1")
    )
    write_partition = partial(
        _write_files, folder=folder, date=date, file_bytes=file_bytes, level=level
    )
    with Scratch(spark) as scratch:
        # Sort deterministically so that a retried task writes identical files.
        output_df = lookup(records, scratch.keep(duplicate_digests), "digest")
        output_df = output_df.sortWithinPartitions("page_id", "id")
        map_batches(
            output_df, write_partition, "file string, records long"
        ).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list a folder's ``*.warc`` and ``*.warc.gz`` paths in a ``file`` column."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.option("pathGlobFilter", "*.{warc,warc.gz}").load(folder)
    return files.selectExpr("path AS file")


def read_warc(files: DataFrame, max_record_bytes: int = 512 << 20) -> DataFrame:
    """Read each ``file`` into records and quarantined gaps, with ``start`` and ``end`` offsets.

    Records have ``headers`` (with lowercase names) and a ``payload``. Gaps have neither, and their
    ``fault`` names the failed check. Files are streamed regardless of compression, so a task holds
    one record at a time. Records larger than ``max_record_bytes`` are reported as gaps.
    """
    num_partitions = files.sparkSession.sparkContext.defaultParallelism * 4
    paths = files.select("file").dropna().distinct().repartition(num_partitions)
    return map_batches(
        paths, partial(_read_files, max_bytes=max_record_bytes), _ENTRY_SCHEMA
    )


def select_gaps(entries: DataFrame) -> DataFrame:
    """Select the quarantined byte ranges from ``read_warc`` output."""
    return entries.filter("fault IS NOT NULL").select("file", "start", "end", "fault")


def select_captures(entries: DataFrame) -> DataFrame:
    """Select response and revisit records, with their main headers, from ``read_warc`` output."""
    header_columns = aliased_columns(
        page_id=f"try_cast(headers['{PAGE_ID.lower()}'] AS long)",
        url="headers['warc-target-uri']",
        record_type="headers['warc-type']",
        record_id="headers['warc-record-id']",
        original_id="headers['warc-refers-to']",
    )
    passthrough_columns = entries.drop(
        "file", "start", "end", "fault", "headers"
    ).columns
    return entries.select(*header_columns, *passthrough_columns).filter(
        "record_type IN ('response', 'revisit')"
    )


def resolve_revisits(captures: DataFrame, *inherited_columns: str) -> DataFrame:
    """Populate each revisit's ``inherited_columns`` from the response it references.

    Takes ``select_captures`` output and adds ``refers_to``, the response's page ID. All of these
    columns are null for a revisit whose response is missing.
    """
    originals = (
        captures.filter("record_type = 'response'")
        .groupBy(F.col("record_id").alias("original_id"))
        .agg(F.min(F.struct("page_id", *inherited_columns)).alias("original"))
    )
    revisits = lookup(
        captures.filter("record_type = 'revisit'"), originals, "original_id"
    )
    inherited_exprs = {name: F.col(f"original.{name}") for name in inherited_columns}
    resolved = revisits.withColumns(
        inherited_exprs | {"refers_to": F.col("original.page_id")}
    )
    responses = captures.filter("record_type = 'response'")
    return responses.unionByName(resolved.drop("original"), allowMissingColumns=True)


def _write_files(
    batches: Batches, folder: str, date: str, file_bytes: int, level: int
) -> Iterator[Columns]:
    def iter_gzip_members() -> Iterator[tuple[int, bytes]]:
        bytes_written = 0
        for block in blocks(batches, "payload"):
            for page in block.to_pylist():
                member = zlib.compress(_serialize_record(page, date), level, wbits=31)
                yield bytes_written // file_bytes, member
                bytes_written += len(member)

    for file_index, members in groupby(iter_gzip_members(), itemgetter(0)):
        path = (
            f"{folder}/{TaskContext.get().partitionId():06d}-{file_index:05d}.warc.gz"
        )
        record_count = 0
        with new_file(path) as file:
            for _, member in members:
                file.write(member)
                record_count += 1
        yield [[path], [record_count]]


def _serialize_record(page: dict, date: str) -> bytes:
    original = page["original"] or page
    is_response = original["id"] == page["id"]
    http_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    block = (
        f"{http_prefix}{len(page['payload'])}\r\n\r\n".encode()
        + page["payload"] * is_response
    )
    headers = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        PAGE_ID: page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if not is_response:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original)
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original)
        headers["WARC-Refers-To-Date"] = date
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_text}\r\n".encode() + block + RECORD_END


def _record_id(page: dict) -> str:
    return f"<{uuid.UUID(page['id'], version=3).urn}>"


def _target_uri(page: dict) -> str:
    return _UNSAFE_IN_HEADER.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _read_files(batches: Batches, max_bytes: int) -> Iterator[Columns]:
    def iter_entries() -> Iterator[tuple[int, tuple]]:
        estimated_bytes = 0
        for path in (path for batch in batches for path in batch["file"].to_pylist()):
            with open_file(path) as file:
                for entry in recover_records(file, max_bytes):
                    yield estimated_bytes // BLOCK_BYTES, (
                        path,
                        entry.start,
                        entry.end,
                        *_entry_fields(entry),
                    )
                    estimated_bytes += 1000 + (
                        len(entry.block) if isinstance(entry, Record) else 0
                    )

    for _, rows in groupby(iter_entries(), itemgetter(0)):
        yield list(map(list, zip(*map(itemgetter(1), rows))))


def _entry_fields(entry: Record | Gap) -> tuple:
    return (
        (entry.fault, None, None)
        if isinstance(entry, Gap)
        else (None, entry.headers, entry.payload)
    )
