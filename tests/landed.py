"""Reference implementation of landed-file ingestion using Python's built-in CSV reader."""

import csv
import io
from datetime import datetime
from typing import NamedTuple

from staylake.schemas import ENTITIES, Entity
from tests.datasets import read_table

HEADERS = {entity.name: list(entity.fields) for entity in ENTITIES}


class LandedFile(NamedTuple):
    path: str
    arrived_at: datetime
    status: str
    entity: str | None = None
    folder: str | None = None
    header: list[str] | None = None
    loaded: tuple = ()
    rejected: tuple = ()


def _parse(path: str, arrived_at: datetime, content: str, by_name: bool) -> LandedFile:
    entity, partition_dir, filename, *extra_segments = path.split("/")
    if extra_segments or entity not in HEADERS or not filename.endswith(".csv"):
        return LandedFile(path, arrived_at, "ignored")
    ingestion_date = partition_dir.removeprefix("ingestion_date=")
    records = list(
        filter(None, csv.reader(io.StringIO(content.removeprefix("\ufeff"), "")))
    )
    if not records:
        return LandedFile(path, arrived_at, "empty", entity, ingestion_date)
    header, *body = records
    expected_columns = HEADERS[entity]
    if header != expected_columns and not (
        by_name and all(header.count(column) == 1 for column in expected_columns)
    ):
        return LandedFile(
            path,
            arrived_at,
            "bad_header",
            entity,
            ingestion_date,
            header,
            (),
            tuple(body),
        )
    valid_records = (
        dict(zip(header, record)) for record in body if len(record) == len(header)
    )
    loaded = tuple(
        [record[column] for column in expected_columns] for record in valid_records
    )
    rejected = tuple(record for record in body if len(record) != len(header))
    return LandedFile(
        path, arrived_at, "loaded", entity, ingestion_date, header, loaded, rejected
    )


def landed_files(source: str, by_name: bool = False) -> list[LandedFile]:
    notifications_by_path = {
        notification["path"]: notification
        for notification in read_table(source, "landing_files")
    }
    return [
        _parse(**notification, by_name=by_name)
        for notification in notifications_by_path.values()
    ]


def loaded_rows(source: str, entity: Entity, by_name: bool = False) -> list[tuple]:
    """Return an entity's expected Bronze rows: file path, fields, ingestion date, arrival time."""
    return [
        (file.path, *(field or None for field in record), file.folder, file.arrived_at)
        for file in landed_files(source, by_name)
        if file.entity == entity.name
        for record in file.loaded
    ]
