"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the directory containing the other input tables. All stages except the last preserve the input
columns. Edge cases are handled as documented in `schedule_audit.llm` and in each operator, and
empty input produces empty output.
"""

from __future__ import annotations

import uuid
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from schedule_audit.cluster import (
    glob_paths,
    escape_glob,
    new_scratch_path,
    remove_owned_dir,
    scratch_space,
    materialize,
)
from schedule_audit.llm.decontamination import decontaminate
from schedule_audit.llm.jaccard_join import drop_near_duplicates
from schedule_audit.llm.quality_classifier import fit_quality_classifier
from schedule_audit.llm.queries import NUM_SHARDS, fit_language_mixture, read_table
from schedule_audit.llm.sharding import assign_shards, build_uniform_layout
from schedule_audit.session import build_session

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the weak-label classifier, including null and blank texts."""
    return fit_quality_classifier(docs).filter(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item's word 10-gram, or an entire shorter item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample common languages and upsample rare ones, preserving the expected token count."""
    return fit_language_mixture(docs, read_table(spark, sf_dir, "labels")).resample(
        docs
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns. Each copy of a repeated document gets its own slot."""
    return assign_shards(docs, build_uniform_layout(NUM_SHARDS))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_languages),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table, checkpointing each stage's output to Parquet."""
    return resume(spark, sf_dir, new_scratch_path(spark, "pipeline"))


def resume(
    spark: SparkSession, sf_dir: str, work_dir: str, stages: Sequence[Stage] = STAGES
) -> DataFrame:
    """Resume after the last completed stage in `work_dir`, which must be exclusive to this job.

    Each stage attempt writes to a new subdirectory. A checkpoint written by this call is deleted
    once the next one is complete, so the call stores at most two copies of the corpus at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    pending = stages
    for num_completed, (name, _) in enumerate(stages, 1):
        for marker in glob_paths(spark, work_dir, f"{name}-*/_SUCCESS"):
            docs = spark.read.parquet(escape_glob(marker.removesuffix("/_SUCCESS")))
            pending = stages[num_completed:]
    previous_path = None
    for name, stage in pending:
        path = f"{work_dir}/{name}-{uuid.uuid4().hex}"
        with scratch_space(spark):
            docs = materialize(stage(spark, docs, sf_dir), path)
        if previous_path:
            remove_owned_dir(spark, previous_path)
        previous_path = path
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a data directory and write the output partitioned by shard."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="the folder with documents, benchmark and labels")
    parser.add_argument("out", help="a new folder for the shards")
    parser.add_argument(
        "--work", help="keep progress in this folder, and go on from what is there"
    )
    options = parser.parse_args(argv)
    spark = build_session()
    with scratch_space(spark):
        shards = resume(
            spark, options.data, options.work or new_scratch_path(spark, "pipeline")
        )
        shards.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
            options.out
        )


if __name__ == "__main__":
    main()
