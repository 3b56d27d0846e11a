"""Tests for versioned tables, merge operations and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from staylake.operators import merge
from staylake.operators.frames import create_small_df
from staylake.operators.merge import DuplicateKeyError, append, replace_groups, upsert
from staylake.sources.folders import (
    ConcurrentWriteError,
    CommitLog,
    Scratch,
    new_scratch_path,
)
from staylake.sources.table import LOADED_AT, Table
from tests.compare import assert_same_rows
from tests.stops import fail_before_publishing


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a folder" / "things"))


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_df(
        spark, pairs, "key string, value int"
    ).repartition(1)


def test_table_does_not_exist_until_published(table, rows):
    table.write(rows(("a", 1)))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_preserves_snapshot_for_existing_readers(table, rows):
    snapshot_df = table.replace(rows(("a", 1)), mark="x")
    table.replace(snapshot_df.selectExpr("key", "value + 1 AS value"))
    assert_same_rows(snapshot_df, [("a", 1)])
    assert_same_rows(table.read(), [("a", 2)])
    assert table.note("mark") == "x"


def test_publish_rejects_concurrent_write(table, rows):
    base_version = table.version()
    table.publish(table.write(rows(("a", 1))), base_version)
    with pytest.raises(ConcurrentWriteError):
        table.publish(table.write(rows(("b", 2))), base_version)
    assert_same_rows(table.read(), [("a", 1)])


def test_append_and_upsert_reject_schema_mismatch(table, rows):
    table.replace(rows(("a", 1)))
    with pytest.raises(ValueError, match="rebuild the table"):
        append(table, rows(("b", 2)).drop("value"))
    with pytest.raises(ValueError, match="rebuild the table"):
        upsert(table, rows(("b", 2)), "key")


def test_upsert_does_not_rewrite_existing_files(table, rows):
    upsert(table, rows(("a", 1)), "key")
    before = upsert(table, rows(("b", 2), ("c", 3), ("d", None)), "key")
    load_times = dict(table.scan().select("key", LOADED_AT).collect())

    after = upsert(table, rows(("b", 20), ("d", None), ("e", 5)), "key")

    assert after.files.paths[:-1] == before.files.paths
    assert after.notes["taken"] == 3
    assert_same_rows(
        table.read(), [("a", 1), ("b", 20), ("c", 3), ("d", None), ("e", 5)]
    )
    reloaded = (
        dict(table.scan().select("key", LOADED_AT).collect()).items()
        - load_times.items()
    )
    assert {key for key, _ in reloaded} == {"b", "d", "e"}


def test_small_upserts_are_compacted_without_rewriting_large_folder(
    table, rows, monkeypatch
):
    monkeypatch.setattr(merge, "MAX_LOOSE_FOLDERS", 3)
    expected = {str(key): key for key in range(5000)}
    initial_version = upsert(table, rows(*expected.items()), "key")
    for step in range(5):
        batch = {"7": step, str(step): None, f"new {step}": step}
        expected |= batch
        paths = upsert(table, rows(*batch.items()), "key").files.paths
        assert len(paths) <= 3 and paths[0] == initial_version.files.paths[0]
    assert_same_rows(table.read(), expected.items())


def test_ordered_merge_keeps_greatest_row_regardless_of_arrival_order(table, rows):
    for batch in (
        [("a", 2), ("b", None), ("c", 1)],
        [("a", 1), ("b", 0)],
        [("a", 2), ("b", -1)],
    ):
        replace_groups(table, rows(*batch), "key", order=["value"])
    assert_same_rows(table.read(), [("a", 2), ("b", 0), ("c", 1)])


def test_commit_log_returns_latest_commit_number(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path / "ledger"))
    for commit_number in range(12):
        assert commit_log.last_number() == commit_number
        commit_log.write(commit_number + 1, {})


def test_upsert_rejects_duplicate_keys(table, rows):
    upsert(table, rows(("a", 1)), "key")
    with pytest.raises(DuplicateKeyError, match='"b"'):
        upsert(table, rows(("a", 2), ("b", 3), ("b", 3)), "key")
    assert_same_rows(table.read(), [("a", 1)])


def test_failed_or_empty_upsert_leaves_table_unchanged(table, rows):
    initial_version = upsert(table, rows(("a", 1)), "key")
    with fail_before_publishing("things", version=2):
        upsert(table, rows(("a", 2)), "key")
    assert upsert(table, rows(), "key") == initial_version
    assert_same_rows(table.read(), [("a", 1)])


def test_replace_groups_can_shrink_or_grow_groups(table, rows):
    replace_groups(table, rows(("a", 1), ("a", 2), ("b", 3), ("c", 4)), "key")
    replace_groups(table, rows(("a", 5), ("b", 6), ("b", 7)), "key")
    assert_same_rows(table.read(), [("a", 5), ("b", 6), ("b", 7), ("c", 4)])


def test_scratch_removes_only_its_own_directory(spark, rows):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        assert_same_rows(scratch.keep(rows(("a", 1))), [("a", 1)])
        assert len(set(checkpoint_dir.iterdir()) - before) == 1
    assert set(checkpoint_dir.iterdir()) == before


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert new_scratch_path(session).startswith("hdfs:///work/staylake-")
