"""Tests for atomic writes to stored tables."""

import json

import pytest

from fleetsift.sources import stored_table
from fleetsift.sources.stored_table import StoredTable

SCHEMA = "id bigint, age bigint, note string"


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = StoredTable(spark, str(tmp_path), SCHEMA, "id div 10")
    seeded_table.append(
        spark.createDataFrame([(1, 5, "a"), (2, 5, "b"), (11, 5, "c")], SCHEMA), batch=0
    )
    return seeded_table


def rows(table, *values):
    return table.spark.createDataFrame(values, SCHEMA)


def read_notes(table):
    return sorted(
        (row.id, row.note)
        for row in StoredTable(table.spark, table.folder).read().collect()
    )


def test_upsert_rewrites_only_affected_partitions(table):
    unaffected_files = table.read([1]).inputFiles()
    assert table.upsert(rows(table, (1, 0, None), (3, 0, "d")), ["id"]) == {0}
    assert read_notes(table) == [(1, None), (2, "b"), (3, "d"), (11, "c")]
    assert table.read([1]).inputFiles() == unaffected_files
    assert [path[-6:] for path in table.unused_folders()] == ["part=0"]


def test_upsert_keeps_row_with_highest_ordering_value(table):
    table.upsert(
        rows(table, (1, 4, "old"), (2, 6, "new"), (2, 7, None)), ["id"], keep="age"
    )
    assert read_notes(table) == [(1, "a"), (2, None), (11, "c")]


def test_inserts_and_stale_updates_do_not_rewrite_partitions(table):
    table.upsert(
        rows(table, (1, 5, "a"), (2, 4, "old"), (3, 0, "d")), ["id"], keep="age"
    )
    assert (
        read_notes(table) == [(1, "a"), (2, "b"), (3, "d"), (11, "c")]
        and table.unused_folders() == []
    )


def test_unchanged_rows_do_not_rewrite_partitions(table):
    table.upsert(rows(table, (1, 5, "a"), (3, None, "d"), (11, 5, None)), ["id"])
    table.synchronize(
        rows(table, (1, 5, "a"), (2, 5, "b"), (3, None, "d"), (4, 0, "e")), {0}
    )
    assert read_notes(table) == [(1, "a"), (2, "b"), (3, "d"), (4, "e"), (11, None)]
    assert [path[-6:] for path in table.unused_folders()] == ["part=1"]
    table.synchronize(rows(table, (4, 0, "e")), {0, 1})
    assert read_notes(table) == [(4, "e")]


def test_version_files_list_only_changes_between_snapshots(
    table, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "_GENERATION", 3)
    for partition in range(2, 6):
        StoredTable(table.spark, table.folder).replace(
            rows(table, (10 * partition, 0, "x")), [partition - 2]
        )
    assert read_notes(table) == [(40, "x"), (50, "x")]
    partitions_per_version = [
        sorted(json.loads(file.read_text())["folders"])
        for file in sorted(tmp_path.glob("versions/*/*.json"))
    ]
    assert partitions_per_version == [
        ["0", "1"],
        ["0", "2"],
        ["1", "3"],
        ["3", "4"],
        ["3", "5"],
    ]


def test_batch_replay_is_idempotent(table):
    StoredTable(table.spark, table.folder).append(rows(table, (1, 5, "a")), batch=0)
    assert len(read_notes(table)) == 3


def test_many_appends_are_compacted(table):
    for batch_id in range(1, 18):
        table.append(
            table.spark.sql("SELECT 3L AS id, 0L AS age, 'x' AS note"), batch_id
        )
    assert len(read_notes(table)) == 20 and len(table.read([0]).inputFiles()) < 6


def test_interrupted_write_preserves_previous_version(table, stop_before_commit):
    with stop_before_commit("versions"):
        table.overwrite(rows(table, (9, 9, "lost")))
    assert read_notes(table) == [(1, "a"), (2, "b"), (11, "c")]


def test_rejects_concurrent_writer(table):
    StoredTable(table.spark, table.folder).append(rows(table, (3, 0, "first")))
    with pytest.raises(FileExistsError):
        table.append(rows(table, (4, 0, "second")))


def test_missing_table_requires_schema(spark, tmp_path):
    assert StoredTable(spark, str(tmp_path), SCHEMA).read().columns == [
        "id",
        "age",
        "note",
    ]
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path))
