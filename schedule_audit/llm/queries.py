"""Queries that run the operators on a data directory and return one summary row per document."""

from __future__ import annotations

from fractions import Fraction
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
)

from schedule_audit.llm.corpus import sample_by_hash
from schedule_audit.llm.decontamination import measure_contamination
from schedule_audit.llm.domains import fit_domain_classifier
from schedule_audit.llm.jaccard_join import find_near_duplicate_groups
from schedule_audit.llm.mixing import Mixture, fit_mixture
from schedule_audit.llm.positional_index import PositionalIndex
from schedule_audit.llm.quality_classifier import fit_quality_classifier
from schedule_audit.llm.quality_rules import apply_quality_rules, learn_quality_rules
from schedule_audit.llm.secret_scan import (
    KNOWN_SECRET_PATTERNS,
    OPAQUE_KIND,
    scan_secrets,
)
from schedule_audit.llm.sharding import (
    assign_shards,
    build_uniform_layout,
    shard_for_key,
)
from schedule_audit.llm.substring_dedup import remove_repeated_passages
from schedule_audit.llm.suffix_dedup import remove_repeated_bytes
from schedule_audit.llm.text_statistics import COUNT_COLUMNS
from schedule_audit.operators.joins import sparse_join

NUM_SHARDS = 16
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
MAX_LANGUAGE_EXAMPLES = 20_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def duckdb_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of the named query."""
    return (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")


def fit_language_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit sampling rates that match `LANGUAGE_WEIGHTS`, predicting each language from the text.

    `lang` is trusted only for reviewed documents (those in `labels`). The classifier is trained on
    at most `MAX_LANGUAGE_EXAMPLES` of them.
    """
    doc_id = col("doc_id").cast("bigint")
    reviewed_ids = sample_by_hash(
        labels.select(doc_id), MAX_LANGUAGE_EXAMPLES, "doc_id"
    ).distinct()
    domains_df = docs.select(doc_id, "text", col("lang").alias("domain"))
    examples = sparse_join(domains_df, reviewed_ids, ["doc_id"], "inner")
    return fit_mixture(
        docs, fit_domain_classifier(examples, [*LANGUAGE_WEIGHTS]), LANGUAGE_WEIGHTS
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise secrets per document, using `source` as the owner and `doc_id` as the repository."""

    def count_secrets(field: str, value: str) -> Column:
        return size(F.filter("secrets", lambda secret: secret[field] == value)).cast(
            "bigint"
        )

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", spans)

    known_secrets = F.filter("secrets", lambda secret: secret["kind"] != OPAQUE_KIND)
    return scan_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            count_secrets("kind", kind).alias(f"n_{kind}")
            for kind in KNOWN_SECRET_PATTERNS
        ),
        sha2(format_spans(known_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        *(
            count_secrets("verdict", verdict).alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
        concat_ws(",", "secrets.verdict").alias("verdicts"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained only on weak labels."""
    docs = read_table(spark, data_dir, "documents")
    return (
        fit_quality_classifier(docs)
        .score(docs)
        .select("doc_id", "quality_score", "kept")
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that match the target language weights."""
    docs = read_table(spark, data_dir, "documents")
    rates_df = fit_language_mixture(
        docs, read_table(spark, data_dir, "labels")
    ).with_rates(docs)
    posterior_cols = (
        get("posterior", i).alias(f"p_{lang}")
        for i, lang in enumerate(LANGUAGE_WEIGHTS)
    )
    return rates_df.select("doc_id", "n_tokens", *posterior_cols, "rate", "copies")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 35-word passages that occur more than once."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, `kept` flag and the learned rule that rejects it, if any."""
    docs = read_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    evaluated_df = apply_quality_rules(docs, rules)
    return evaluated_df.select(
        "doc_id", *COUNT_COLUMNS[:5], "base_failed", "kept", "rule"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarise the matching items."""
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"))
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
        size("near_items").cast("bigint").alias("n_near_items"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 200-byte substrings that occur more than once."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard under `NUM_SHARDS + 1` shards."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = assign_shards(manifest, build_uniform_layout(NUM_SHARDS))
    return sharded_df.withColumn(
        "grown_shard", shard_for_key("doc_id", build_uniform_layout(NUM_SHARDS + 1))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of 3-word shingles (threshold 0.9)."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), 3, Fraction(9, 10)
    )
    return groups.select("doc_id", "n_shingles", "component_id")
