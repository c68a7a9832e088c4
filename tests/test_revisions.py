"""Tests that incremental updates to a long history read only affected partitions and write only changed ones."""

from pathlib import Path

import numpy as np
import pytest

from fleetsift.plans import features_sql
from fleetsift.schemas import TABLE_SCHEMAS
from fleetsift.sources.stored_table import StoredTable
from fleetsift.streaming import final_tables_sql
from fleetsift.streaming.readings import FeatureRefresh, RollingFeatures
from tests.helpers import add_file, assert_same_rows, at, run_sql

BOTH_FILL_MODES = pytest.mark.parametrize(
    "interpolates", [False, True], ids=["forward", "interpolated"]
)


class MicroBatchHarness:
    """Run each batch of node readings through a restarted job and check its output against the reference SQL."""

    def __init__(self, spark, folder: Path, interpolates: bool, monkeypatch):
        def spy_read(table, partitions=None):
            read_partitions = (
                table.partitions
                if partitions is None
                else table.partitions & set(partitions)
            )
            self.read.setdefault(Path(table.folder).name, set()).update(read_partitions)
            return original_read(table, partitions)

        self.spark = spark
        self.folder = folder
        self.interpolates = interpolates
        original_read = StoredTable.read
        self.history = "joined" if interpolates else "readings"
        add_file(folder, "pod_metrics", [])
        monkeypatch.setattr(StoredTable, "read", spy_read)

    def deliver(self, rows: list[tuple]) -> None:
        """Process a batch, recording the partitions `read` and `written` per table and those whose features `changed`."""
        self.read, self.written, existing_dirs = (
            {},
            {},
            set(self.folder.glob("job/*/data/*/part=*")),
        )
        input_dir = Path(
            add_file(self.folder, "node_metrics", rows), "node_metrics.parquet"
        )
        filename = f"part-{len(list(input_dir.iterdir())) - 1}.parquet"
        batch_df = self.spark.read.schema(TABLE_SCHEMAS["node_metrics"]).parquet(
            str(input_dir / filename)
        )
        if self.interpolates:
            job = FeatureRefresh(self.spark, f"{self.folder}/job")
            reference_sql = features_sql.NODE_FEATURES
            previous_df = job.features.read()
            job.apply(
                filename,
                batch_df,
                self.spark.read.parquet(f"{self.folder}/pod_metrics.parquet"),
            )
        else:
            job = RollingFeatures(self.spark, f"{self.folder}/job")
            reference_sql = final_tables_sql.CAUSAL_FEATURES
            previous_df = job.features.read()
            job(batch_df, 0)
        for partition_dir in (
            set(self.folder.glob("job/*/data/*/part=*")) - existing_dirs
        ):
            self.written.setdefault(partition_dir.parts[-4], set()).add(
                int(partition_dir.name.removeprefix("part="))
            )
        self.changed, self.job = (
            job.features.partitions_of(job.features.read().subtract(previous_df)),
            job,
        )
        assert_same_rows(job.features.read(), run_sql(reference_sql, str(self.folder)))


@pytest.fixture
def deliveries(spark, tmp_path, interpolates, monkeypatch):
    return MicroBatchHarness(spark, tmp_path, interpolates, monkeypatch)


def make_reading(node: str, minute: float, memory_until: float = np.inf) -> tuple:
    """Build a node reading. Minute 0 is a period boundary, and the third metric is always null."""
    memory = 5 + np.cos(minute) if minute < memory_until else None
    return (
        node,
        at(600.0 + 60 * minute),
        2 + np.sin(minute),
        memory,
        None,
        1.0 + minute % 7,
    )


@BOTH_FILL_MODES
def test_late_row_and_stale_metric_touch_only_affected_partitions(deliveries):
    minutes = np.arange(0, 360, 0.5)
    stale_metric_rows = [
        make_reading("dead", minute, memory_until=20) for minute in minutes
    ]
    deliveries.deliver(
        [
            *(make_reading("live", minute) for minute in minutes if minute != 47),
            *stale_metric_rows,
        ]
    )

    deliveries.deliver(
        [
            make_reading("live", 47),
            make_reading("live", 360),
            make_reading("dead", 360, memory_until=20),
        ]
    )
    assert (
        deliveries.written["features"] == deliveries.changed
        and len(deliveries.changed) == 2
    )
    assert (
        len(deliveries.read[deliveries.history]) <= 6
        and len(deliveries.job.features.partitions) == 25
    )
    assert len(deliveries.read[f"{deliveries.history}_periods"]) == 13

    # In-order readings rewrite nothing, so restarting the job for each batch leaves no obsolete output.
    obsolete_dirs = deliveries.job.features.unused_folders()
    deliveries.deliver(
        [
            make_reading("live", 360),
            make_reading("live", 361),
            make_reading("dead", 361, memory_until=20),
        ]
    )
    assert (
        deliveries.job.features.unused_folders() == obsolete_dirs
        and len(obsolete_dirs) == 1
    )
    assert (
        len(deliveries.written["features"]) == 1
        and len(deliveries.read[deliveries.history]) == 2
    )


@BOTH_FILL_MODES
def test_handles_arbitrary_gaps_and_sparse_nodes(deliveries):
    rng = np.random.default_rng(4)
    first_batch = []
    second_batch = []
    third_batch = []
    for node_id in range(60):
        minutes = np.arange(0, 400, rng.choice([0.5, 1, 4, 15, 45]))
        values = rng.uniform(1, 2, (len(minutes), 4)).astype(object)
        for metric in range(4):
            start, end = np.sort(rng.uniform(-150, 550, 2))
            is_missing = ((start < minutes) & (minutes < end)) ^ (node_id % 3 == 0)
            values[is_missing | (rng.random(len(minutes)) < 0.1), metric] = None
        batch_ids = rng.choice(
            3,
            len(minutes),
            p=[1 - 2 / len(minutes), 1 / len(minutes), 1 / len(minutes)],
        )
        batch_ids[node_id % 7 : node_id % 7 + node_id % 2] = 1
        # Some late rows supply a value inside a metric's gap, before its first value or after its last.
        values[(batch_ids > 0) & (rng.random(len(minutes)) < 0.3)] = 9.0
        for batch_id, minute, row in zip(batch_ids, minutes, values):
            (first_batch, second_batch, third_batch)[batch_id].append(
                (f"node-{node_id}", at(600.0 + 60 * minute), *row)
            )
    for batch in (
        first_batch,
        second_batch,
        [row for row in third_batch if not at(3000) < row[1] < at(22_000)],
    ):
        deliveries.deliver(batch)
        assert deliveries.written["features"] == deliveries.changed
