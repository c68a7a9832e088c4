"""Turn a raw corpus into training tokens: filter, deduplicate, decontaminate, mix and encode."""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from fleetsift.cluster import discarding_intermediates, materialize
from fleetsift.llm import stages
from fleetsift.llm.staging import apply_stages
from fleetsift.session import session_builder

STAGES = [
    ("quality_rules", stages.drop_low_quality),
    ("near_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("source_mix", stages.mix),
    ("token_ids", stages.write_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Apply the stages to `<sf_dir>/documents.parquet`, and return the account of the token store in `output_dir`.

    Each stage's result is written as Parquet, and read from there by the next. With a `work_dir` those results are kept
    in it, and a job that was stopped goes on after the last stage that it finished.
    """
    *filters, (_, write_tokens) = STAGES
    with discarding_intermediates(spark):
        docs_df = apply_stages(spark, filters, sf_dir, work_dir)
        return materialize(
            write_tokens(spark, docs_df, sf_dir, output_dir), outlive_block=True
        )


def main() -> None:
    """Run the pipeline from `spark-submit` and report what remains after each stage."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="the folder for the token store")
    parser.add_argument(
        "--work-dir", help="keep each stage's documents here, and resume from them"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fleetsift").setLevel(logging.INFO)
    summary_df = run(
        session_builder().getOrCreate(), args.data_dir, args.output_dir, args.work_dir
    )
    summary_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
