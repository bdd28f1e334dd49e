"""Detect credentials and use their frequency across the corpus to flag those likely to be real.

A value published by many owners is treated as a documentation example. A random-looking value with
a single owner is probably a live secret, however many repositories contain it. Candidate values are
hashed before they leave the task that finds them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from schedule_audit.cluster import materialize
from schedule_audit.llm.corpus import (
    DOCUMENT_KEY,
    Columns,
    apply_annotation_step,
    join_annotations,
    select_keyed_texts,
    map_texts,
)
from schedule_audit.operators.joins import lookup_join

EXAMPLE_OWNER_THRESHOLD = 3
EXAMPLE_REPOSITORY_THRESHOLD = 10

# Maps each kind to (regex whose last group captures the value, minimum value length).
KNOWN_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# Any other long key-like token. Reported only if it looks random and is not an example.
OPAQUE_KIND = "opaque"
_OPAQUE_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
_SECRET_KINDS = [*KNOWN_SECRET_PATTERNS, OPAQUE_KIND]

# Matches every text that contains a candidate, while ruling out most others.
_PREFILTER_PATTERN = r"(?i:password|passwd|secret|token|api_?key)|[A-Za-z0-9+/_-]{20}"
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your|x{6}|0{8}|1234567|abcdefg"
)
_CANDIDATES_SCHEMA = (
    "found array<struct<start int, kind int, end int, digest binary, random boolean>>"
)


def scan_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    owner_threshold: int = EXAMPLE_OWNER_THRESHOLD,
    repository_threshold: int = EXAMPLE_REPOSITORY_THRESHOLD,
    *,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a `secrets` array sorted by start and kind, empty if none are found or the text is null.

    Each entry has `start` and `end` (code points, end exclusive), `kind`, the corpus-wide counts
    `n_owners` and `n_repositories` for its value, and the first `verdict` that applies:

    * `example`: at least `owner_threshold` owners have the value, or multiple owners have it in at
      least `repository_threshold` repositories in total;
    * `placeholder`: the value does not look random;
    * `shared`: multiple owners have the value;
    * `live`: a single owner has the value.

    Repositories are scoped to their owner. Null counts as one owner or repository, and duplicate
    rows do not affect the counts.

    For an assignment such as `token = ...`, the span starts at the value, or at the keyword if
    `whole_matches` is set. Either way, only the value is counted and classified.
    """
    ownership_cols = col(owner_col).alias("owner"), col(repository_col).alias(
        "repository"
    )
    scan_batch = partial(_scan_texts, whole_matches=whole_matches)
    scanned_df = map_texts(
        select_keyed_texts(docs, *ownership_cols), scan_batch, _CANDIDATES_SCHEMA
    )
    candidates = materialize(
        scanned_df.select(*DOCUMENT_KEY, "owner", "repository", inline("found"))
    )
    digest_counts = (
        candidates.groupBy("digest", "owner")
        .agg(count_distinct(struct("repository")).alias("repositories"))
        .groupBy("digest")
        .agg(
            F.count("*").alias("n_owners"),
            F.sum("repositories").alias("n_repositories"),
        )
    )
    is_shared = col("n_owners") > 1
    is_common = is_shared & (col("n_repositories") >= repository_threshold)
    verdict = (
        when((col("n_owners") >= owner_threshold) | is_common, "example")
        .when(~col("random"), "placeholder")
        .when(is_shared, "shared")
        .otherwise("live")
    )
    secret = struct("start", "kind", "end", "n_owners", "n_repositories", "verdict")
    with_kind_names = transform(
        "secrets", lambda s: s.withField("kind", get(lit(_SECRET_KINDS), s["kind"]))
    )
    findings = (
        lookup_join(candidates, digest_counts, ["digest"], "inner")
        .withColumn("verdict", verdict)
        .filter(
            (col("kind") != _SECRET_KINDS.index(OPAQUE_KIND))
            | (col("verdict") != "example")
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set(secret)).alias("secrets"))
    )

    def add_secrets(df: DataFrame) -> DataFrame:
        return join_annotations(df, findings).withColumn(
            "secrets", coalesce(with_kind_names, array())
        )

    return apply_annotation_step(docs, add_secrets, ["secrets"])


def _scan_texts(texts: pa.Array, whole_matches: bool) -> Columns:
    candidates, texts = [[] for _ in range(len(texts))], texts.cast(pa.large_binary())
    for i in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[i].as_py().decode(errors="replace")
        for kind, match_start, value_start, end in _find_candidates(text):
            start = match_start if whole_matches else value_start
            value = text[value_start:end]
            digest = hashlib.sha256(value.encode()).digest()
            candidates[i].append(
                (start, _SECRET_KINDS.index(kind), end, digest, _looks_random(value))
            )
    return {"found": candidates}


def _find_candidates(text: str) -> Iterator[tuple[str, int, int, int]]:
    matched_mask = bytearray(len(text))
    for kind, (pattern, min_length) in KNOWN_SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text):
            start, end = match.span(match.lastindex)
            if end - start >= min_length:
                matched_mask[start:end] = b"\1" * (end - start)
                yield kind, match.start(), start, end
    for match in re.finditer(_OPAQUE_TOKEN_PATTERN, text):
        start, end = match.span()
        if (
            _has_frequent_char_class_changes(match[0])
            and _looks_random(match[0])
            and not any(matched_mask[start:end])
        ):
            yield OPAQUE_KIND, start, start, end


def _has_frequent_char_class_changes(value: str) -> bool:
    """Check whether `value` switches often between digits, lowercase and uppercase letters.

    Keys do this far more often than identifiers.
    """
    has_digit_and_letter = re.search("[0-9]", value) and re.search("[A-Za-z]", value)
    return bool(has_digit_and_letter) and 3 * len(
        re.findall("[0-9]+|[A-Z]?[a-z]+|[A-Z]+", value)
    ) >= len(value)


def _looks_random(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= min(3, 0.75 * math.log2(len(value))) and not re.search(
        _PLACEHOLDER_PATTERN, value
    )
