"""Hash-bucketed Parquet for large tables that are repeatedly joined or grouped by the same keys."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetsift import folders
from fleetsift.cluster import (
    new_intermediate_dir,
    parquet_writer,
    eager_shuffle_cleanup,
)

SCRATCH_DATABASE_CONF = "spark.fleetsift.scratchDatabase"


@dataclass(frozen=True)
class BucketLayout:
    """A bucketing spec that costs one shuffle on the first write and avoids later shuffles on the bucket keys.

    If all rows in each task already have the same keys, set `in_place` to skip the initial shuffle too.
    """

    count: int
    keys: Sequence[str]
    in_place: bool = False

    def write(self, df: DataFrame, path: str) -> None:
        """Write a new directory with one file per bucket. Input already in this layout is not shuffled."""
        spark = df.sparkSession
        partitioned_df = df if self.in_place else df.repartition(self.count, *self.keys)
        writer = parquet_writer(partitioned_df).bucketBy(self.count, *self.keys)
        with _temp_table_name(spark) as table_name, eager_shuffle_cleanup(spark):
            writer.saveAsTable(table_name, path=folders.qualify_path(spark, path))

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read a directory written in this layout as a bucketed table. Other readers see it as plain Parquet."""
        bucket_clause = (
            f"CLUSTERED BY ({', '.join(self.keys)}) INTO {self.count} BUCKETS"
        )
        with _temp_table_name(spark) as table_name:
            statement = f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION :folder"
            spark.sql(statement, {"folder": folders.qualify_path(spark, path)})
            return spark.table(table_name)

    def materialize(self, df: DataFrame, outlive_block: bool = False) -> DataFrame:
        """Like `cluster.materialize`, but bucket the output in this layout."""
        path = new_intermediate_dir(df.sparkSession, outlive_block)
        self.write(df, path)
        return self.read(df.sparkSession, path, df.schema.toDDL())


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table, and drop the table on exit without deleting its files.

    The table is needed because Spark only reads bucketing metadata from its catalog.
    """
    table_name = f"spark_catalog.{spark.conf.get(SCRATCH_DATABASE_CONF, 'default')}.fleetsift_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
