"""Test ingestion using Python's CSV reader as the reference implementation."""

import csv
import io
import re
from collections import defaultdict
from datetime import date
from pathlib import Path
from urllib.parse import unquote

import pytest

from staylake.ingest import queries
from staylake.ingest.bronze import Bronze
from staylake.ingest.landing import (
    read_landing_folder,
    read_landing_csv,
    read_file_notifications,
)
from staylake.schemas import BOOKINGS, ENTITIES, HOSTS, REVIEWS
from staylake.streaming.arrivals import run_until_caught_up
from staylake.streaming.jobs import auto_ingest
from staylake.streaming.queries import stream_auto_ingest
from tests.compare import assert_same_rows
from tests.datasets import land_files, read_table
from tests.landed import landed_files, loaded_rows
from tests.stops import fail_before_publishing


@pytest.mark.parametrize(
    "query, by_name",
    [(queries.ingest_landing_files, False), (queries.ingest_by_column_name, True)],
)
def test_reports_status_and_row_counts_per_file(spark, source, query, by_name):
    expected = [
        (
            file.path,
            file.entity,
            file.folder,
            file.status,
            len(file.loaded),
            len(file.rejected),
        )
        for file in landed_files(source, by_name)
    ]
    assert_same_rows(query(spark, source), expected)


def test_load_by_name_maps_fields_to_matching_columns(spark, awkward, warehouse):
    bronze = Bronze(warehouse)
    bronze.load(read_file_notifications(spark, awkward), by_name=True)
    for entity in ENTITIES:
        expected = loaded_rows(awkward, entity, by_name=True)
        assert len(expected) > len(loaded_rows(awkward, entity))
        assert_same_rows(bronze.read(entity), expected)


def test_review_records(spark, source):
    expected = [row[:-1] for row in loaded_rows(source, REVIEWS)]
    assert_same_rows(queries.read_review_files(spark, source), expected)


def test_streamed_bookings(spark, source):
    expected = [row[:-1] for row in loaded_rows(source, BOOKINGS)]
    assert_same_rows(stream_auto_ingest(spark, source), expected)


def test_header_catalog(spark, source):
    partitions_by_header = defaultdict(list)
    for file in landed_files(source):
        if file.header:
            partitions_by_header[file.entity, tuple(file.header)].append(file.folder)
    schema_fields = {entity.name: tuple(entity.fields) for entity in ENTITIES}
    expected = [
        (
            entity,
            ",".join(header),
            len(partitions),
            len(set(partitions)),
            min(partitions),
            max(partitions),
            ",".join(sorted(set(schema_fields[entity]) - set(header))),
            ",".join(sorted(set(header) - set(schema_fields[entity]))),
            header == schema_fields[entity],
        )
        for (entity, header), partitions in partitions_by_header.items()
    ]
    assert_same_rows(queries.catalog_landing_schemas(spark, source), expected)


def test_files_load_exactly_once_across_failures_and_reruns(spark, awkward, warehouse):
    bronze = Bronze(warehouse)
    files_df = read_file_notifications(spark, awkward)
    with fail_before_publishing("file_log"):
        bronze.load(files_df)
    assert bronze.read(BOOKINGS).isEmpty()

    bronze.load(files_df.filter("path LIKE '%plain.csv'"))
    initial_mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(warehouse.root).rglob("*.parquet")
    }
    bronze.load(files_df)
    bronze.load(files_df)

    for entity in ENTITIES:
        assert_same_rows(bronze.read(entity), loaded_rows(awkward, entity))
    assert bronze.file_log().count() == len(landed_files(awkward))
    assert warehouse.table("file_log", "bronze").version().number == 2
    assert initial_mtimes == {path: path.stat().st_mtime_ns for path in initial_mtimes}


def test_refresh_backfills_missed_and_rejected_files_exactly_once(
    spark, source, warehouse
):
    outage = (date(2024, 12, 29), date(2025, 1, 12))
    actual_df = queries.ingest_missed_files(spark, source, outage, warehouse.root)
    expected = [
        (
            file.path,
            file.entity,
            (
                "missed"
                if outage[0] <= file.arrived_at.date() <= outage[1]
                else strict.status
            ),
            file.status,
            len(file.loaded),
            len(file.rejected),
            min((record[0] for record in file.loaded if record[0]), default=None),
        )
        for strict, file in zip(
            landed_files(source), landed_files(source, by_name=True)
        )
    ]
    assert_same_rows(actual_df, expected)

    bronze = Bronze(warehouse)
    version = warehouse.table("file_log", "bronze").version()
    bronze.load(read_file_notifications(spark, source), by_name=True)
    assert warehouse.table("file_log", "bronze").version() == version
    assert_same_rows(bronze.read(BOOKINGS), loaded_rows(source, BOOKINGS, by_name=True))
    assert bronze.rejected_records().count() == sum(row[5] for row in expected)


def test_oversized_file_does_not_block_others_and_can_be_retried(
    spark, warehouse, tmp_path
):
    header = ",".join(HOSTS.fields) + "\n"
    record = "H" + "," * (len(HOSTS.fields) - 1) + "\n"
    folder = "hosts/ingestion_date=2025-01-01"
    landing = tmp_path / "landing"
    for count in (1, 99):
        land_files(
            landing,
            [{"path": f"{folder}/{count}.csv", "content": header + record * count}],
        )
    with (landing / folder / "huge.csv").open("wb") as sparse_file:
        sparse_file.truncate(3 << 30)
    files_df = read_landing_folder(spark, str(landing), True, max_file_bytes=500)
    bronze = Bronze(warehouse)
    run_until_caught_up(auto_ingest(files_df, warehouse))
    assert_same_rows(
        bronze.file_log().select("status"), zip(["loaded", "too_large", "too_large"])
    )
    bronze.load(read_landing_folder(spark, str(landing)), by_name=True)
    assert_same_rows(
        bronze.file_log().select("status"), zip(["loaded", "loaded", "too_large"])
    )
    assert bronze.read(HOSTS).count() == 100


def test_rejected_records_are_stored_verbatim(spark, awkward, warehouse):
    bronze = Bronze(warehouse)
    bronze.load(read_file_notifications(spark, awkward))
    actual = [
        (row.path, row.reason, *csv.reader(io.StringIO(row.record, "")))
        for row in bronze.rejected_records().collect()
    ]
    expected = [
        (file.path, "field_count" if file.status == "loaded" else "bad_header", record)
        for file in landed_files(awkward)
        for record in file.rejected
    ]
    assert_same_rows(actual, expected)


def test_auto_ingest_loads_new_landing_files(spark, awkward, warehouse, tmp_path):
    landing = tmp_path / "landing zone"
    notifications = read_table(awkward, "landing_files")
    for batch in (notifications[:25], notifications[25:], []):
        land_files(landing, batch)
        files_df = read_landing_folder(spark, str(landing), streaming=True)
        run_until_caught_up(auto_ingest(files_df, warehouse))
    bronze = Bronze(warehouse)
    bronze.load(read_landing_folder(spark, f"{landing}/"))
    for entity in (BOOKINGS, HOSTS):
        expected = [row[:-1] for row in loaded_rows(awkward, entity)]
        assert_same_rows(bronze.read(entity).drop("arrived_at"), expected)


def test_well_formed_files_can_be_read_in_place(spark, awkward, tmp_path):
    notifications = read_table(awkward, "landing_files")
    land_files(
        tmp_path, [event for event in notifications if "/deeper/" not in event["path"]]
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_landing_csv(spark, str(tmp_path), REVIEWS).collect()

    valid_paths = {
        file.path for file in landed_files(awkward) if file.loaded and not file.rejected
    }
    land_files(
        tmp_path / "sound",
        [event for event in notifications if event["path"] in valid_paths],
    )
    reviews_df = read_landing_csv(spark, str(tmp_path / "sound"), REVIEWS)
    assert reviews_df.schema.simpleString() == REVIEWS.raw_schema.simpleString()
    crlf_paths = {
        event["path"] for event in notifications if re.match(".*\r\n", event["content"])
    }
    expected = []
    for path, *fields, folder, _ in loaded_rows(awkward, REVIEWS):
        if path in crlf_paths:
            fields = [field and field.replace("\r\n", "\n") for field in fields]
        if path in valid_paths:
            expected.append((*fields, unquote(folder)))
    assert_same_rows(reviews_df.drop("arrived_at"), expected)
