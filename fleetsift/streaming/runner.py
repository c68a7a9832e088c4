"""Run a streaming query with an available-now or processing-time trigger."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from fleetsift.cluster import discarding_intermediates, resolve_job_dir

TRIGGER_INTERVAL_CONF = "spark.fleetsift.triggerInterval"

Job = TypeVar("Job", bound=Callable[[DataFrame, int], object])


def run_stream(
    stream: DataFrame,
    job_factory: Callable[[SparkSession, str], Job],
    output_dir: str | None,
    name: str,
) -> Job:
    """Run a job on all data that arrived since its last run. Its tables and checkpoint are in `<output_dir>/<name>`.

    If the session sets a trigger interval, the query keeps polling for new files until it is stopped.
    """
    job_dir = f"{resolve_job_dir(stream.sparkSession, output_dir)}/{name}"
    job = job_factory(stream.sparkSession, job_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with discarding_intermediates(stream.sparkSession):
            job(batch, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{job_dir}/checkpoint"
    )
    interval = stream.sparkSession.conf.get(TRIGGER_INTERVAL_CONF, None)
    query = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return job
