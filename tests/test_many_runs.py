"""Tests that the number of tasks reading and parsing run files scales with data size. All inputs are synthetic."""

from fleetsift.cluster import default_partition_count
from fleetsift.sources.exports import load_run_files
from fleetsift.sources.tables import read_table
from tests.helpers import at


def test_small_run_files_are_coalesced_into_few_partitions(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "1m")
    for run in range(60):
        (run_dir := tmp_path / "kind=node" / f"run={run}@a+b").mkdir(parents=True)
        (run_dir / "part-0.txt").write_text(str(run))
    files_df = load_run_files(spark, str(tmp_path)).drop("written_at")
    assert files_df.rdd.getNumPartitions() <= default_partition_count(spark)
    assert sorted(files_df.collect()) == [
        (run, "a b", "node", str(run)) for run in range(60)
    ]
