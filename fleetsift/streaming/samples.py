"""Streaming jobs over raw samples."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetsift.cluster import materialize_and_join, materialize
from fleetsift.functions.times import period_number, period_start, time_literal
from fleetsift.operators.rates import (
    BLOCK_DURATION,
    counter_rates,
    estimate_slice_width,
    estimate_task_count,
)
from fleetsift.operators.samples import (
    FIRST_ARRIVAL_ORDER,
    SAMPLE_KEY,
    SAMPLE_SCHEMA,
    finite_samples,
    with_series_id,
    invalid_samples,
    is_counter,
    valid_samples,
)
from fleetsift.schemas import LOOKBACK, SERIES_KEYS, TABLE_SCHEMAS, string_fields_ddl
from fleetsift.sources.stored_table import StoredTable, stream_partition_expr
from fleetsift.sources.tables import spread_if_small, stream_table
from fleetsift.streaming.runner import run_stream

GAUGE_WINDOW = timedelta(minutes=5)
MAX_DELAY = timedelta(minutes=5)
SESSION_GAP = timedelta(minutes=5)


class SampleIngest:
    """Upserts the first valid arrival per series and timestamp into `samples`, and invalid rows into `invalid`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.samples = StoredTable(
            spark, f"{folder}/samples", SAMPLE_SCHEMA, stream_partition_expr(spark)
        )
        schema = f"{TABLE_SCHEMAS['raw_samples']}, reason string"
        self.invalid = StoredTable(
            spark,
            f"{folder}/invalid",
            schema,
            stream_partition_expr(spark, "received_at"),
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.invalid.upsert(
            invalid_samples(batch).dropDuplicates(["sample_id"]), ["sample_id"]
        )
        self.samples.upsert(
            with_series_id(valid_samples(spread_if_small(batch, "raw_samples"))),
            SAMPLE_KEY,
            FIRST_ARRIVAL_ORDER,
        )


class CounterRates:
    """Maintains `rates` by recomputing the periods affected by new samples."""

    def __init__(self, spark: SparkSession, folder: str):
        self.samples = StoredTable(
            spark, f"{folder}/samples", SAMPLE_SCHEMA, stream_partition_expr(spark)
        )
        schema = f"{string_fields_ddl(*SERIES_KEYS)}, ts timestamp_ntz, rate double"
        self.rates = StoredTable(
            spark, f"{folder}/rates", schema, self.samples.partition_by
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        counters = finite_samples(
            spread_if_small(batch, "raw_samples").filter(is_counter())
        )
        self.samples.upsert(with_series_id(counters), SAMPLE_KEY, FIRST_ARRIVAL_ORDER)

        # The lookback window is no longer than a period, so it extends into the previous period at most.
        affected_bounds = counters.withColumn(
            "ts", F.explode(F.array("ts", F.col("ts") + F.lit(LOOKBACK)))
        )
        join_keys = ["node", "metric"]
        periods = self.rates.partitions_of(affected_bounds)
        stored = self.samples.read(periods | {period - 1 for period in periods})
        affected = (
            materialize_and_join(
                stored, counters.select(*join_keys).distinct(), join_keys, "left_semi"
            )
            if self.rates.partitions
            else stored
        )
        rates = counter_rates(
            affected,
            slice_width=estimate_slice_width(stored),
            tasks=estimate_task_count(stored),
        )
        self.rates.upsert(rates.filter(self.rates.partition.isin(periods)), SAMPLE_KEY)


class GaugeWindows:
    """Maintains each node's gauge means per tumbling window in `windows`, and late-arriving samples in `late`.

    Lateness is based on the sample's `received_at`, so it doesn't depend on processing time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{SAMPLE_SCHEMA}, received_at timestamp_ntz"
        self.samples = StoredTable(
            spark, f"{folder}/samples", schema, stream_partition_expr(spark)
        )
        self.late = StoredTable(
            spark, f"{folder}/late", schema, self.samples.partition_by
        )
        schema = "node string, metric string, ts timestamp_ntz, on_time bigint, late bigint, mean_value double"
        self.windows = StoredTable(
            spark, f"{folder}/windows", schema, self.samples.partition_by
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        gauges = finite_samples(
            spread_if_small(batch, "raw_samples").filter(~is_counter())
        )
        affected_partitions = self.samples.upsert(
            with_series_id(gauges, "received_at"), SAMPLE_KEY, FIRST_ARRIVAL_ORDER
        )

        is_late = F.col("received_at") - F.col("ts") > F.lit(MAX_DELAY)
        deduplicated = self.samples.read(affected_partitions).withColumn(
            "is_late", is_late
        )
        self.late.replace(deduplicated.filter("is_late"), affected_partitions)
        windows = deduplicated.groupBy(
            "node", "metric", period_start("ts", GAUGE_WINDOW).alias("ts")
        ).agg(
            F.expr("count_if(NOT is_late) AS on_time"),
            F.expr("count_if(is_late) AS late"),
            F.expr("avg(value) FILTER (WHERE NOT is_late) AS mean_value"),
        )
        self.windows.replace(windows, affected_partitions)


class SeriesSessions:
    """Sessionizes each series into intervals of continuous reporting, stored in `sessions`."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{string_fields_ddl(*SERIES_KEYS)}, ts timestamp_ntz"
        self.times = StoredTable(
            spark, f"{folder}/times", schema, stream_partition_expr(spark)
        )
        schema = f"{string_fields_ddl(*SERIES_KEYS)}, first_ts timestamp_ntz, last_ts timestamp_ntz, samples bigint"
        self.sessions = StoredTable(
            spark, f"{folder}/sessions", schema, stream_partition_expr(spark, "last_ts")
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        samples = finite_samples(batch)
        lookback_partitions = self.sessions.partitions_of(
            samples.select((F.col("ts") - F.lit(SESSION_GAP)).alias("last_ts"))
        )
        if not lookback_partitions:
            return
        batch_keys = (
            with_series_id(finite_samples(spread_if_small(batch, "raw_samples")))
            .select(*SAMPLE_KEY)
            .distinct()
        )
        seen_keys = self.times.read(self.times.partitions_of(samples))
        new_keys = materialize(
            batch_keys.join(seen_keys, list(SAMPLE_KEY), "left_anti")
        )

        # Pre-aggregate within time blocks so that only a few rows per series are merged with the stored sessions.
        sample_sessions = new_keys.selectExpr(
            *SERIES_KEYS, "ts AS first_ts", "ts AS last_ts", "1L AS samples"
        )
        new_sessions = _merge_sessions(
            sample_sessions.withColumn(
                "block", period_number("first_ts", BLOCK_DURATION)
            ),
            [*SERIES_KEYS, "block"],
        )
        stored = self.sessions.read(
            {
                partition
                for partition in self.sessions.partitions
                if partition >= min(lookback_partitions)
            }
        )
        max_start_ts = time_literal(samples.agg(F.max("ts")).first()[0] + SESSION_GAP)
        candidates = stored.filter(F.col("first_ts") <= max_start_ts).join(
            new_sessions, list(SERIES_KEYS), "left_semi"
        )
        affected_partitions = self.sessions.partitions_of(candidates)
        merged = _merge_sessions(
            new_sessions.drop("block").unionByName(
                self.sessions.read(affected_partitions)
            ),
            list(SERIES_KEYS),
        )
        # Mark sample keys as seen only after their sessions are committed.
        self.sessions.replace(merged, affected_partitions, batch_id)
        self.times.append(new_keys, batch_id)


def _merge_sessions(sessions: DataFrame, keys: list[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_ts")
    prev_max_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "starts", F.col("first_ts") - prev_max_end > F.lit(SESSION_GAP)
        )
        .withColumn("session", F.count_if("starts").over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("samples").alias("samples"),
        )
        .drop("session")
    )


def _stream_raw_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "raw_samples")


def stream_ingest_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest valid raw samples, deduplicated by series and timestamp, and return the resulting table."""
    return run_stream(
        _stream_raw_samples(spark, data_dir), SampleIngest, output_dir, "ingest"
    ).samples.read()


def stream_counter_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute five-minute counter rates, updating them when late samples arrive for a window."""
    return run_stream(
        _stream_raw_samples(spark, data_dir), CounterRates, output_dir, "counter_rates"
    ).rates.read()


def stream_gauge_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average each node's gauges over five-minute windows, routing late samples to a separate table."""
    job = run_stream(
        _stream_raw_samples(spark, data_dir), GaugeWindows, output_dir, "gauge_windows"
    )
    return job.windows.read().withColumnRenamed("ts", "window_start")


def stream_series_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the reporting sessions of each series to surface outages and missing pods."""
    return run_stream(
        _stream_raw_samples(spark, data_dir),
        SeriesSessions,
        output_dir,
        "series_sessions",
    ).sessions.read()
