"""Checkpoint documents to Parquet between stages so that an interrupted job can skip completed stages.

Every stage joins its results to the documents by id, and on a large corpus those results are too big to broadcast.
Checkpoints are therefore bucketed by id: the first stage shuffles the texts, and later joins shuffle only the results.
"""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsift import folders
from fleetsift.bucketing import BucketLayout
from fleetsift.cluster import discarding_intermediates, file_bytes
from fleetsift.llm.corpus import read_benchmark, read_documents
from fleetsift.llm.parcels import bucket_count

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_BUCKET_FILE_BYTES = 64 << 20

_log = logging.getLogger(__name__)


def apply_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the named stages in order on the documents in `data_dir` and return the final output.

    Without a `work_dir`, stage outputs are intermediate tables. With one, they are checkpointed and reused as long as
    the input files and the stage names up to that point are unchanged. Use a new `work_dir` after changing a stage's
    logic.
    """
    docs = read_documents(spark, data_dir)
    layout = id_buckets(docs)
    lineage = _input_version(spark, data_dir) if work_dir else ""
    for name, stage in stages:
        lineage = hashlib.sha256(f"{lineage}/{name}".encode()).hexdigest()[:16]
        with discarding_intermediates(spark):
            if work_dir:
                compute = partial(stage, spark, docs, data_dir)
                docs = _load_or_compute(
                    spark, f"{work_dir}/{name}-{lineage}", compute, layout
                )
            else:
                docs = layout.materialize(
                    stage(spark, docs, data_dir), outlive_block=True
                )
        if _log.isEnabledFor(logging.INFO):
            _log.info("%s leaves %d rows", name, docs.count())
    return docs


def id_buckets(docs: DataFrame) -> BucketLayout:
    """Return a `doc_id` bucket layout for a file-backed corpus, sized to use all cores and keep tasks small."""
    spark = docs.sparkSession
    num_buckets = max(
        bucket_count(file_bytes(docs), _BUCKET_FILE_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    return BucketLayout(
        min(num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))),
        ["doc_id"],
    )


def _input_version(spark: SparkSession, data_dir: str) -> str:
    """Fingerprint the input files by path, size and modification time, without reading any data columns."""
    file_hash = F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("file")
    hashes = (
        read_documents(spark, data_dir)
        .select(file_hash)
        .union(read_benchmark(spark, data_dir).select(file_hash))
    )
    return str(hashes.distinct().agg(F.bit_xor("file")).first()[0])


def _load_or_compute(
    spark: SparkSession,
    stage_dir: str,
    compute: Callable[[], DataFrame],
    layout: BucketLayout,
) -> DataFrame:
    """Load a checkpoint, computing and writing it first if it is missing.

    Each attempt writes to its own subdirectory. The `finished` manifest identifies the attempt that completed.
    """
    if not folders.exists(spark, f"{stage_dir}/finished"):
        docs, attempt_id = compute(), uuid.uuid4().hex
        layout.write(docs, f"{stage_dir}/{attempt_id}")
        new_manifest = {
            "attempt": attempt_id,
            "buckets": layout.count,
            "schema": docs.schema.toDDL(),
        }
        folders.publish_text(spark, stage_dir, "finished", json.dumps(new_manifest))
    manifest = json.loads(folders.read_text(spark, f"{stage_dir}/finished"))
    return BucketLayout(manifest["buckets"], layout.keys).read(
        spark, f"{stage_dir}/{manifest['attempt']}", manifest["schema"]
    )
