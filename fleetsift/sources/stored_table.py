"""A versioned Parquet table with atomic commits."""

import json
import time
import uuid
from collections.abc import Collection, Sequence
from datetime import timedelta
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetsift import folders
from fleetsift.cluster import materialize, parquet_writer
from fleetsift.functions.times import period_number_sql
from fleetsift.operators.reshape import keep_max_per_key

PARTITION_HOURS_CONF = "spark.fleetsift.partitionHours"
STREAM_PARTITION_MINUTES_CONF = "spark.fleetsift.streamPartitionMinutes"
RETENTION_SECONDS_CONF = "spark.fleetsift.retentionSeconds"
UNPARTITIONED = "0"

# A partition is compacted once it has accumulated this many appends.
_MAX_PIECES = 16
_WRITERS_PER_PARTITION = 8
# Number of manifests per generation directory. The first is a full snapshot; the rest list only changed partitions.
_GENERATION = 32


def time_partition_expr(spark: SparkSession, column: str = "ts") -> str:
    """Return a SQL expression that partitions by time period. An update rewrites the periods it affects."""
    return period_number_sql(
        column, timedelta(hours=int(spark.conf.get(PARTITION_HOURS_CONF, "24")))
    )


def stream_partition_expr(spark: SparkSession, column: str = "ts") -> str:
    """Return a fine-grained partition expression, so a micro-batch reads and rewrites about as much data as it holds."""
    minutes = int(spark.conf.get(STREAM_PARTITION_MINUTES_CONF, "15"))
    if minutes <= 0 or minutes % 5:
        raise ValueError(
            f"{STREAM_PARTITION_MINUTES_CONF} must be a multiple of 5, the length of rate and gauge windows."
        )
    return period_number_sql(column, timedelta(minutes=minutes))


def rebalance_for_write(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Rebalance to a few writers per output partition to avoid small files. Adaptive execution splits large partitions.

    The salt hashes the leading key columns and the hour, which spreads a skewed node across writers but keeps each of
    its hours together. Rows are sorted by those keys so that they compress well regardless of cardinality.
    """
    keys = [
        name
        for name, _ in takewhile(
            lambda column: column[1] in ("string", "bigint"), rows.dtypes[:3]
        )
    ]
    hour_cols = [F.hour("ts")] if "ts" in rows.columns else []
    salted_df = rows.withColumn(
        "_writer",
        F.pmod(
            F.xxhash64(*partition_cols, *keys, *hour_cols),
            F.lit(_WRITERS_PER_PARTITION),
        ),
    )
    sort_cols = dict.fromkeys([*partition_cols, *keys, *(["ts"] if hour_cols else [])])
    return (
        salted_df.hint("rebalance", *partition_cols, "_writer")
        .drop("_writer")
        .sortWithinPartitions(*sort_cols)
    )


class StoredTable:
    """A single-writer Parquet table with integer partition IDs.

    Overwriting Parquet in place loses data if the job fails midway. Instead, each commit writes its partitions to a new
    directory and then publishes a small versioned manifest that maps those partitions to their directories. Until then,
    readers see the previous version. A writer deletes directories that it wrote and later replaced once the retention
    period has passed. Directories from earlier runs are left in place; `unused_folders` lists those that can be deleted.

    `schema` and `partition_by` (a numeric SQL expression) apply only to a new table; an existing table uses its stored
    settings. A commit can record its micro-batch ID, which makes replaying that batch a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | None = None,
        partition_by: str = UNPARTITIONED,
    ):
        self.spark = spark
        self.folder = folder
        if state := _read_latest_state(spark, f"{folder}/versions"):
            self._state = state
        elif schema:
            self._state = {
                "version": 0,
                "schema": schema,
                "partition_by": partition_by,
                "batch": None,
                "folders": {},
            }
        else:
            raise FileNotFoundError(f"There is no table in {folder}.")
        self.schema = StructType.fromDDL(self._state["schema"])
        self.partition_by = self._state["partition_by"]
        # Maps each directory created by this writer to the time it was replaced, or None while it is in use.
        self._own_folders: dict[str, float | None] = {}

    @property
    def partition(self) -> Column:
        """The column expression for a row's partition ID."""
        return F.expr(f"bigint({self.partition_by})")

    @property
    def partitions(self) -> set[int]:
        """The IDs of all non-empty partitions."""
        return set(map(int, self._state["folders"]))

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the IDs of the partitions that `rows` belong to."""
        return {
            part_id for (part_id,) in rows.select(self.partition).distinct().collect()
        }

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current version of the table, optionally limited to the given partitions."""
        selected_parts = (
            self.partitions
            if partitions is None
            else self.partitions.intersection(partitions)
        )
        paths = [
            f"{self.folder}/{path}"
            for part_id in selected_parts
            for path in self._state["folders"][str(part_id)]
        ]
        if not paths:
            return no_rows(self.spark, self._state["schema"])
        return self.spark.read.schema(self.schema).parquet(*paths)

    def widen(self, schema: str) -> None:
        """Evolve to `schema` if it only adds columns, which are null in existing rows. The next commit persists it."""
        if set(self.schema) < set(new_schema := StructType.fromDDL(schema)):
            self.schema, self._state = new_schema, self._state | {"schema": schema}

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append rows, compacting any fragmented partitions."""
        fragmented_parts = self._crowded()
        self.replace(
            rows.select(*self.schema.names).unionByName(self.read(fragmented_parts)),
            fragmented_parts,
            batch,
        )

    def overwrite(self, rows: DataFrame) -> set[int]:
        """Replace all rows and return the IDs of the partitions written."""
        return self.replace(rows, self.partitions)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], keep: str | None = None
    ) -> set[int]:
        """Upsert rows by `keys`, which must determine the partition. Return the partition IDs of the incoming rows.

        If `keep` (a SQL expression) is given, duplicate keys are allowed and the existing or incoming row with the
        highest value is retained. Otherwise, incoming keys must be unique, and a row replaces the existing one if any
        column differs. Incoming rows that change nothing are not written.
        """
        rows = rows.select(*self.schema.names)
        rows = keep_max_per_key(rows, keys, keep) if keep else rows
        if not self.partitions:
            return self.overwrite(rows)
        rows = materialize(rows.to(self.schema))
        incoming_parts = self.partitions_of(rows)
        stale_parts = set()
        if overlapping_parts := incoming_parts & self.partitions:
            rows, new_parts_df = rows.filter(
                self.partition.isin(overlapping_parts)
            ), rows.filter(~self.partition.isin(overlapping_parts))
            # Spark can't compare map columns, so serialize them to JSON first.
            columns_sql = ", ".join(
                f"to_json({name})" if "map<" in dtype else name
                for name, dtype in rows.dtypes
            )
            compare_sql, compare_op = (
                (keep, ">") if keep else (f"struct({columns_sql})", "!=")
            )
            existing_df = self.read(incoming_parts).selectExpr(
                *keys, f"{compare_sql} AS _rival", "true AS _is_stored"
            )
            changes_df = rows.join(existing_df, list(keys), "left").filter(
                f"_rival IS NULL OR {compare_sql} {compare_op} _rival"
            )
            changes_df = materialize(changes_df.drop("_rival"))
            rows, stale_parts = changes_df.drop("_is_stored"), self.partitions_of(
                changes_df.filter("_is_stored")
            )
            rows = (
                rows
                if overlapping_parts == incoming_parts
                else rows.unionByName(new_parts_df)
            )
        self._supersede(rows, keys, stale_parts)
        return incoming_parts

    def replace_groups(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Like `upsert`, but for non-unique keys: the incoming rows for a key replace all of its existing rows."""
        stale_parts = set()
        if self.partitions:
            rows = materialize(rows)
            stale_parts = self.partitions_of(
                self.read(self.partitions_of(rows)).join(rows, list(keys), "left_semi")
            )
        self._supersede(rows, keys, stale_parts)

    def synchronize(self, rows: DataFrame, partitions: set[int]) -> None:
        """Make `partitions` match `rows`, which must be distinct. Append to them unless deletes or compaction are needed."""
        rows = rows.select(*self.schema.names)
        parts_to_rewrite = self.partitions_of(self.read(partitions).subtract(rows)) | (
            self._crowded() & partitions
        )
        self.replace(
            rows.subtract(self.read(partitions - parts_to_rewrite)), parts_to_rewrite
        )

    def replace(
        self, rows: DataFrame, partitions: Collection[int], batch: int | None = None
    ) -> set[int]:
        """Atomically truncate `partitions` and append `rows`. Return the IDs of the partitions written."""
        if batch is not None and batch == self._state["batch"]:
            return set()
        commit_dir = f"data/{uuid.uuid4().hex}"
        rows = rows.to(self.schema).withColumn("part", self.partition)
        if self.partition_by != UNPARTITIONED:
            rows = rebalance_for_write(rows, "part")
        parquet_writer(rows).partitionBy("part").save(f"{self.folder}/{commit_dir}")

        written_parts = [
            name.removeprefix("part=")
            for name in folders.list_names(self.spark, f"{self.folder}/{commit_dir}")
        ]
        part_paths = {
            part_id: paths
            for part_id, paths in self._state["folders"].items()
            if int(part_id) not in partitions
        }
        part_paths |= {
            part_id: [*part_paths.get(part_id, []), f"{commit_dir}/part={part_id}"]
            for part_id in written_parts
        }
        state = self._state | {
            "version": self._state["version"] + 1,
            "batch": batch,
            "folders": part_paths,
        }
        self._publish(state)
        self._own_folders |= dict.fromkeys(
            f"{commit_dir}/part={part_id}" for part_id in written_parts
        )
        self._expire()
        return set(map(int, written_parts))

    def unused_folders(self) -> list[str]:
        """List directories the current version doesn't reference: replaced partitions and orphans of failed commits."""
        active_paths = {
            path for paths in self._state["folders"].values() for path in paths
        }
        all_paths = (
            f"data/{commit_id}/{name}"
            for commit_id in folders.list_names(self.spark, f"{self.folder}/data")
            for name in folders.list_names(
                self.spark, f"{self.folder}/data/{commit_id}"
            )
        )
        return [
            f"{self.folder}/{path}" for path in all_paths if path not in active_paths
        ]

    def _supersede(
        self, rows: DataFrame, keys: Sequence[str], stale_parts: set[int]
    ) -> None:
        """Write `rows`, replacing existing rows with matching keys. Only stale or fragmented partitions are rewritten."""
        parts_to_rewrite = stale_parts | self._crowded()
        self.replace(
            rows.unionByName(
                self.read(parts_to_rewrite).join(rows, list(keys), "left_anti")
            ),
            parts_to_rewrite,
        )

    def _publish(self, state: dict) -> None:
        generation, offset = divmod(self._state["version"], _GENERATION)
        old_paths = self._state["folders"]
        new_paths = state["folders"]
        delta = {
            part_id: new_paths.get(part_id, [])
            for part_id in old_paths | new_paths
            if old_paths.get(part_id) != new_paths.get(part_id)
        }
        manifest_json = json.dumps(state | {"folders": delta if offset else new_paths})
        folders.publish_text(
            self.spark,
            f"{self.folder}/versions/{generation:010}",
            f"{offset:04}.json",
            manifest_json,
        )
        self._state = state

    def _expire(self) -> None:
        """Delete this writer's replaced directories after the retention period, which lets in-flight reads finish."""
        active_paths = {
            path for paths in self._state["folders"].values() for path in paths
        }
        now = time.monotonic()
        for path in self._own_folders.keys() - active_paths:
            replaced_at = self._own_folders[path] = self._own_folders[path] or now
            if now - replaced_at >= float(
                self.spark.conf.get(RETENTION_SECONDS_CONF, "600")
            ):
                file_system, hadoop_path = folders.resolve_hadoop_path(
                    self.spark, f"{self.folder}/{path}"
                )
                file_system.delete(hadoop_path, True)
                del self._own_folders[path]

    def _crowded(self) -> set[int]:
        return {
            int(part_id)
            for part_id, paths in self._state["folders"].items()
            if len(paths) >= _MAX_PIECES
        }


def _read_latest_state(spark: SparkSession, folder: str) -> dict | None:
    for generation in reversed(folders.list_names(spark, folder)):
        file_names = folders.list_names(spark, f"{folder}/{generation}")
        if manifests := [
            json.loads(folders.read_text(spark, f"{folder}/{generation}/{name}"))
            for name in file_names
        ]:
            part_paths = {
                part_id: paths
                for manifest in manifests
                for part_id, paths in manifest["folders"].items()
            }
            return manifests[-1] | {
                "folders": {
                    part_id: paths for part_id, paths in part_paths.items() if paths
                }
            }
    return None


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS blank) LIMIT 0"
    )


def publish(rows: DataFrame, folder: str) -> DataFrame:
    """Create or overwrite the table in `folder` with `rows`, then read it back."""
    spark = rows.sparkSession
    schema = ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)
    table = StoredTable(
        spark,
        folder,
        schema,
        time_partition_expr(spark) if "ts" in rows.columns else UNPARTITIONED,
    )
    table.overwrite(rows)
    return table.read()
