"""Read node or pod CSV data from a single file of any size, or from a directory of files with the same header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsift.cluster import materialize
from fleetsift.functions.labels import MISSING_LABEL
from fleetsift.functions.numbers import finite_or_null, parse_number
from fleetsift.functions.times import parse_clock_time
from fleetsift.operators.reshape import keep_max_per_key
from fleetsift.schemas import string_fields_ddl
from fleetsift.sources.metric_files import METRICS_BY_KIND, TIME_COLUMN


def read_csv_file(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a CSV, keeping the first row per series and timestamp.

    Returns `ts` and the metrics listed in the header, or only `ts` if there are no data rows. Columns are
    interpreted as in `metric_files`. A row with an invalid timestamp or an extra value raises `ValueError`. When
    files in a directory overlap, the file whose name sorts last takes precedence.
    """
    header = _read_header(spark, path, kind)
    column_mapping = {name: f"cell_{position}" for position, name in enumerate(header)}
    metrics = [name for name in METRICS_BY_KIND[kind] if name in column_mapping]
    label_cols = [
        column_mapping[name]
        for name in header
        if kind == "pod" and name not in (TIME_COLUMN, *metrics)
    ]

    parsed_df = spark.read.csv(
        path,
        string_fields_ddl(*column_mapping.values(), "surplus"),
        header=True,
        escape='"',
    ).select(
        parse_clock_time(
            F.when(F.isnull("surplus"), F.col(column_mapping[TIME_COLUMN]))
        ).alias("ts"),
        F.array(
            *(F.coalesce(column, F.lit(MISSING_LABEL)) for column in label_cols)
        ).alias("labels"),
        F.expr(
            "struct(_metadata.file_name, -_metadata.file_block_start, -monotonically_increasing_id()) AS earliness"
        ),
        *(
            parse_number(F.col(column_mapping[metric])).alias(metric)
            for metric in metrics
        ),
    )
    deduplicated_df = keep_max_per_key(parsed_df, ["labels", "ts"], "earliness")
    result_df = materialize(
        deduplicated_df.select(
            "ts", *(finite_or_null(metric).alias(metric) for metric in metrics)
        )
    )
    row_count, valid_ts_count = result_df.selectExpr("count(*)", "count(ts)").first()
    if valid_ts_count < row_count:
        raise ValueError(
            f"{path} has a line with a bad time or with more values than its header."
        )
    return result_df if row_count else result_df.select("ts")


def _read_header(spark: SparkSession, path: str, kind: str) -> list[str]:
    """Read and validate the CSV header, renaming the first column of a node file to `TIME_COLUMN`."""
    raw_df = spark.read.csv(path, escape='"')
    if any(not name.startswith("_c") for name in raw_df.columns):
        raise ValueError(
            f"{path} holds the folders of several timelines; name one of them."
        )
    if not (header_row := raw_df.first()):
        raise ValueError(f"{path} must start with a header.")
    if (file_count := len(raw_df.inputFiles())) > 1:
        text_df = spark.read.text(path)
        if (
            text_df.filter(F.col("value") == text_df.first().value)
            .select("_metadata.file_path")
            .distinct()
            .count()
            < file_count
        ):
            raise ValueError(f"The files in {path} must all have the same header.")
    header = [TIME_COLUMN, *header_row[1:]] if kind == "node" else list(header_row)
    if TIME_COLUMN not in header or len(set(header)) < len(header):
        raise ValueError(
            f"The header of {path} must name the time, and no column twice."
        )
    return header
