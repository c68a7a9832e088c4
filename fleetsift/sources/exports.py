"""Text exports for downstream tools: node and pod CSVs, and lists of anomaly indices.

Each timeline has its own partition directory. With dynamic partition overwrite, Spark stages the files and replaces
only the partitions that received rows, so a rerun overwrites a timeline's previous files, leaves other timelines
unchanged, and never exposes a partial file. Partitions are named after their keys. Names that exceed the length
limit are shortened, and the `<folder>_names` table maps them back to the full names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from fleetsift import folders
from fleetsift.cluster import (
    file_bytes,
    broadcast_or_salted_join,
    default_partition_count,
    partition_count_for_rows,
    with_setting,
)
from fleetsift.functions.csv_text import quote
from fleetsift.functions.labels import get_series_labels
from fleetsift.functions.times import from_micros
from fleetsift.operators.timelines import Timelines
from fleetsift.schemas import (
    NODE_KEYS,
    NODE_METRICS,
    POD_METRICS,
    RUN_KEYS,
    double_fields_ddl,
    string_fields_ddl,
)
from fleetsift.sources.metric_files import TIME_COLUMN
from fleetsift.sources.stored_table import StoredTable, no_rows

# Spark's path escaping can triple the length of a name, and file systems limit names to 255 bytes.
_MAX_PARTITION_NAME_LENGTH = 72
# Spark's directory name for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Rough estimate of bytes per line, used only to size tasks.
_LINE_BYTES = 128

# Standard CSV options that preserve string values exactly.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _encode_keys(keys: Sequence[str]) -> Column:
    """URL-encode the key values and join them into a single filesystem-safe name."""
    return F.concat_ws("@", *(F.url_encode(F.col(key).cast("string")) for key in keys))


def _build_partition_name(keys: Sequence[str]) -> Column:
    """Return the encoded keys, shortened to `<prefix>~<hash>` if too long. Full names never contain a tilde."""
    full_name = _encode_keys(keys)
    short_name = F.concat(
        F.substring(full_name, 1, 24),
        F.lit("~"),
        F.substring(F.sha2(full_name, 256), 1, 40),
    )
    return F.when(
        F.length(full_name) <= _MAX_PARTITION_NAME_LENGTH, full_name
    ).otherwise(short_name)


def _write_name_mapping(df: DataFrame, keys: Sequence[str], folder: str) -> None:
    """Upsert the mapping from shortened to full partition names into `<folder>_names`."""
    names_df = df.select(
        _build_partition_name(keys).alias("name"), _encode_keys(keys).alias("full_name")
    )
    shortened_df = names_df.filter(F.length("full_name") > _MAX_PARTITION_NAME_LENGTH)
    if not shortened_df.isEmpty():
        table = StoredTable(
            df.sparkSession, f"{folder}_names", string_fields_ddl(*names_df.columns)
        )
        table.upsert(shortened_df.distinct(), ["name"])


def _restore_full_names(df: DataFrame, column: str, folder: str) -> DataFrame:
    """Replace shortened partition names in `column` with their full names from `<folder>_names`."""
    if not folders.exists(df.sparkSession, f"{folder}_names/versions"):
        return df
    names_df = (
        StoredTable(df.sparkSession, f"{folder}_names")
        .read()
        .withColumnRenamed("name", column)
    )
    return broadcast_or_salted_join(df, names_df, [column], "left").withColumn(
        column, F.coalesce("full_name", column)
    )


def _decode_key(column: str, position: int = 0) -> Column:
    return F.url_decode(F.split(F.coalesce(column, F.lit("")), "@")[position])


def _dynamic_overwrite_writer(df: DataFrame, *partition_cols: str) -> DataFrameWriter:
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
    )


def _read_files(
    spark: SparkSession,
    folder: str,
    partition_cols: Sequence[str],
    file_format: str,
    schema: str,
    **options: str | bool,
) -> DataFrame:
    """Read all files under `folder`, adding the partition columns and the `file` and `written_at` metadata columns.

    Partition values are parsed from the file paths because Spark's partition discovery is quadratic in the number
    of directories. The task count is based on input size: by default, Spark launches one listing task per directory
    and one read task for every few files.
    """
    with with_setting(
        spark, _LISTING_PARALLELISM_CONF, str(default_partition_count(spark))
    ):
        df = spark.read.load(
            folder, file_format, schema, recursiveFileLookup=True, **options
        )
    num_tasks = max(
        default_partition_count(spark),
        partition_count_for_rows(spark, file_bytes(df) // _LINE_BYTES),
    )
    root_pattern = (
        f"^[^:]++:(?://[^/]*+)?(?:/[^/]++){{{folders.depth(spark, folder)}}}/"
    )
    path = F.col("_metadata.file_path")
    pattern = root_pattern + "".join(f"{name}=([^/]*+)/" for name in partition_cols)
    if folders.holds(spark, folder, f"{partition_cols[0]}="):
        df = df.filter(path.rlike(pattern))
    partition_values = {
        name: _decode_path_segment(F.regexp_extract(path, pattern, group))
        for group, name in enumerate(partition_cols, 1)
    }
    written_at = from_micros(F.unix_micros("_metadata.file_modification_time"))
    return df.withColumns(
        partition_values
        | {"file": F.col("_metadata.file_name"), "written_at": written_at}
    ).coalesce(num_tasks)


def _decode_path_segment(segment: Column) -> Column:
    """Decode a partition value from a file URI. Spark and the URI each percent-encode it, but neither encodes `+`."""
    decoded = segment
    for _ in range(2):
        decoded = F.url_decode(F.replace(decoded, F.lit("+"), F.lit("%2B")))
    return F.when(segment.contains("%"), decoded).when(
        segment != _HIVE_DEFAULT_PARTITION, segment
    )


def _read_whole_files(
    spark: SparkSession, folder: str, *partition_cols: str
) -> DataFrame:
    """Read each file as a single row, with its contents in `value` and its partition columns."""
    if not folders.exists(spark, folder):
        return no_rows(
            spark,
            f"{string_fields_ddl('value', *partition_cols)}, written_at timestamp_ntz",
        )
    return _read_files(
        spark, folder, partition_cols, "text", "value string", wholetext=True
    ).drop("file")


def _nan_to_null(metrics: Sequence[str]) -> list[Column]:
    return [F.expr(f"nanvl({metric}, NULL) AS {metric}") for metric in metrics]


def write_node_csv(nodes_df: DataFrame, timelines: Timelines, folder: str) -> None:
    """Write one time-ordered CSV per node, with the timestamp in an unnamed first column. One task writes each file."""
    _write_name_mapping(nodes_df, NODE_KEYS, folder)
    encoded_df = nodes_df.withColumn("node", _build_partition_name(NODE_KEYS))
    sorted_df = encoded_df.repartition(
        timelines.partitions(encoded_df), "node"
    ).sortWithinPartitions("node", "ts")
    output_df = sorted_df.select(
        "node", F.col("ts").cast("string").alias(""), *_nan_to_null(NODE_METRICS)
    )
    _dynamic_overwrite_writer(output_df, "node").options(
        **_CSV_OPTIONS, emptyValue=""
    ).csv(folder)


def read_node_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files written to `folder` by `write_node_csv`."""
    df = _read_files(
        spark,
        folder,
        NODE_KEYS,
        "csv",
        f"ts timestamp_ntz, {double_fields_ddl(*NODE_METRICS)}",
        **_CSV_OPTIONS,
    )
    return _restore_full_names(df, "node", folder).select(
        _decode_key("node").alias("node"), "ts", *NODE_METRICS
    )


def write_pod_csv(pods_df: DataFrame, labels: Sequence[str], folder: str) -> None:
    """Write pod CSVs partitioned by node. Adaptive execution splits a large node across multiple tasks and files."""
    _write_name_mapping(pods_df, NODE_KEYS, folder)
    timestamp = F.col("ts").cast("string").alias(TIME_COLUMN)
    output_df = pods_df.select(
        _build_partition_name(NODE_KEYS).alias("node"),
        *labels,
        timestamp,
        *_nan_to_null(POD_METRICS),
    )
    _dynamic_overwrite_writer(output_df.hint("rebalance", "node"), "node").options(
        **_CSV_OPTIONS
    ).csv(folder)


def read_pod_csv(spark: SparkSession, labels: Sequence[str], folder: str) -> DataFrame:
    """Read all files written to `folder` by `write_pod_csv`."""
    schema_fields = [
        *(f"{label} string" for label in labels),
        f"{TIME_COLUMN} timestamp_ntz",
        double_fields_ddl(*POD_METRICS),
    ]
    df = _read_files(
        spark,
        folder,
        NODE_KEYS,
        "csv",
        ", ".join(schema_fields),
        **_CSV_OPTIONS,
        multiLine=True,
    )
    df = _restore_full_names(df, "node", folder)
    df = df.select(
        _decode_key("node").alias("node"),
        *labels,
        F.col(TIME_COLUMN).alias("ts"),
        *POD_METRICS,
    )
    return df.fillna("", list(labels))


def read_cells(
    spark: SparkSession, folder: str, columns: Sequence[str], multiline: bool
) -> DataFrame:
    """Read a node or pod export, including headers, as `node`, `file` and string columns. Missing cells are empty."""
    if not folders.exists(spark, folder):
        return no_rows(spark, string_fields_ddl("node", "file", *columns))
    options = _CSV_OPTIONS | {"header": False, "multiLine": multiline}
    lines_df = _read_files(
        spark, folder, NODE_KEYS, "csv", string_fields_ddl(*columns), **options
    )
    return (
        _restore_full_names(lines_df, "node", folder)
        .select(_decode_key("node").alias("node"), "file", *columns)
        .fillna("")
    )


def write_run_files(
    runs_df: DataFrame,
    nodes_df: DataFrame,
    pods_df: DataFrame,
    timelines: Timelines,
    folder: str,
) -> None:
    """Write one node CSV and one pod CSV per collector run, including only the labels and metrics present in it."""
    _write_name_mapping(runs_df, RUN_KEYS, folder)
    timestamp = F.col("ts").cast("string")
    label_names = F.transform(
        F.map_keys("labels"), lambda name: _escape_text_cell(_escape_label_header(name))
    )
    label_values = F.transform(F.map_values("labels"), _escape_text_cell)
    nodes_df = nodes_df.withColumn("series_id", F.lit(""))
    pods_df = pods_df.withColumn("labels", get_series_labels("series_id"))
    node_lines_df = _to_csv_lines(
        nodes_df, "node", NODE_METRICS, [F.lit("")], [timestamp]
    )
    pod_lines_df = _to_csv_lines(
        pods_df,
        "pod",
        POD_METRICS,
        [label_names, F.lit(TIME_COLUMN)],
        [label_values, timestamp],
    )

    lines_df = node_lines_df.union(pod_lines_df).repartition(
        timelines.partitions(nodes_df), "kind", "run"
    )
    is_first = (
        F.row_number().over(
            Window.partitionBy("kind", "run").orderBy("series_id", "ts")
        )
        == 1
    )
    text_df = lines_df.withColumn(
        "text",
        F.when(is_first, F.concat_ws("\n", "header", "line")).otherwise(F.col("line")),
    )
    sorted_df = text_df.sortWithinPartitions("kind", "run", "series_id", "ts")
    _dynamic_overwrite_writer(
        sorted_df.select("kind", "run", "text"), "kind", "run"
    ).text(folder)


def _escape_label_header(name: Column) -> Column:
    """Add a `label_` prefix if the name collides with the timestamp column, a metric or an escaped form of either."""
    is_reserved = name.rlike(
        rf"^(?:label_)*(?:{'|'.join((TIME_COLUMN, *POD_METRICS))})\z"
    )
    return F.when(is_reserved, F.concat(F.lit("label_"), name)).otherwise(name)


def _escape_text_cell(text: Column) -> Column:
    """Escape and quote text for a run file, where cells cannot contain line breaks. Distinct inputs stay distinct."""
    for character, escaped in (("\\", r"\\"), ("\n", r"\n"), ("\r", r"\r")):
        text = F.replace(text, F.lit(character), F.lit(escaped))
    return quote(text)


def _to_csv_lines(
    df: DataFrame,
    kind: str,
    metrics: Sequence[str],
    header_cols: list[Column],
    value_cols: list[Column],
) -> DataFrame:
    """Format each row as a CSV `line` and its file's `header`. A metric must be null in all rows of a run or none."""
    header = F.concat_ws(
        ",",
        *header_cols,
        *(F.expr(f"if({metric} IS NULL, NULL, '{metric}')") for metric in metrics),
    )
    line = F.concat_ws(
        ",", *value_cols, *(F.expr(f"string({metric})") for metric in metrics)
    )
    partition_cols = F.lit(kind).alias("kind"), _build_partition_name(RUN_KEYS).alias(
        "run"
    )
    return df.select(
        *partition_cols, "series_id", "ts", header.alias("header"), line.alias("line")
    )


def load_run_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the files written to `folder` by `write_run_files`, using the `metric_files` table schema."""
    files_df = _restore_full_names(
        _read_whole_files(spark, folder, "kind", "run"), "run", folder
    )
    run_key_cols = _decode_key("run").cast("bigint").alias("run_id"), _decode_key(
        "run", 1
    ).alias("node")
    return files_df.select(
        *run_key_cols, "kind", "written_at", F.col("value").alias("csv_text")
    )


def write_index_files(scored_df: DataFrame, timelines: Timelines, folder: str) -> None:
    """Write one file per timeline listing the sample indices of its anomalies in ascending order, one per line."""
    _write_name_mapping(scored_df, timelines.keys, folder)
    # Normal rows deduplicate to one null, which the writer skips, so a timeline without anomalies gets an empty file.
    anomaly_index = F.when(F.col("is_anomaly"), F.col("sample_index")).alias("index")
    indices_df = scored_df.select(
        _build_partition_name(timelines.keys).alias("timeline"), anomaly_index
    ).distinct()
    indices_df = indices_df.repartition(timelines.partitions(indices_df), "timeline")
    _dynamic_overwrite_writer(
        indices_df.sortWithinPartitions("timeline", "index"), "timeline"
    ).csv(folder, lineSep="\n")


def read_index_files(keys_df: DataFrame, folder: str) -> DataFrame:
    """Add a `file_text` column with the contents of each timeline's index file to a DataFrame of timeline keys."""
    files_df = _read_whole_files(keys_df.sparkSession, folder, "timeline")
    encoded_df = keys_df.withColumn("timeline", _build_partition_name(keys_df.columns))
    # Use a left join because Spark returns no row for an empty file.
    joined_df = encoded_df.join(files_df.fillna("", ["timeline"]), "timeline", "left")
    return joined_df.select(
        *keys_df.columns, F.coalesce("value", F.lit("")).alias("file_text")
    )
