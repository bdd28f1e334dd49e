"""Small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from schedule_audit.cluster import create_small_df

Doc = tuple[int | None, str | None]

SYLLABLES = {
    "en": "th an er on re in ed nd ha at".split(),
    "de": "sch ung keit ge ver ach ein lich ü ß".split(),
    "fr": "eau oi eux que ier é è tre ou ai".split(),
    "es": "ción ñ rr ll ado ez ja bo mi ue".split(),
}


def prose(rng: Random, count: int, lang: str = "en") -> list[str]:
    """Generate `count` synthetic words, about 10% of which end with a period."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    )
    return [word + "." * (rng.random() < 0.1) for word in words]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a near-duplicate with random word substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = prose(rng, rng.randint(0, 1))
    return words


def make_edge_case_corpus(seed: int = 1) -> list[Doc]:
    """Build a corpus with duplicates, shared passages, repetitive or blank text, and null or duplicate ids."""
    rng = Random(seed)
    base = prose(rng, 160)
    passage = prose(rng, 60)
    line = prose(rng, 12)
    word_lists = [
        base,
        base,
        *(apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(30)),
    ]
    word_lists += [
        prose(rng, n) + passage + prose(rng, 40 - n) for n in range(0, 41, 4)
    ]
    word_lists += [prose(rng, 30) + line + prose(rng, 30) for _ in range(25)]
    word_lists += [passage[:n] for n in (1, 2, 3, 4, 34, 35, 36)]
    word_lists += [
        prose(rng, n, "de") * repeats
        for n, repeats in [(1, 300), (3, 50), (37, 2), (90, 3)]
    ]
    word_lists += [["echo"] * 35, ["twice"] * 36, prose(rng, 200, "fr")]
    texts = [" ".join(words) for words in word_lists]
    texts += [
        " \t" + "\r\n\v".join(base) + "\f",
        " ".join(base).upper(),
        " ".join(base),
    ]
    texts += [
        None,
        None,
        "",
        " \n ",
        "x" * 200,
        "y" * 201,
        "é" * 101,
        "a\0b " * 70,
        "😀 İK " * 9,
    ]
    unrelated_text = " ".join(prose(rng, 80, "es"))
    bad_id_docs = [
        (None, texts[3]),
        (None, "no id"),
        (None, None),
        (5, "the same id, another text"),
    ]
    return [*enumerate(texts), (-7, unrelated_text), (-7, unrelated_text), *bad_id_docs]


def make_docs_df(
    spark: SparkSession, docs: Iterable[Doc], num_partitions: int = 3
) -> DataFrame:
    return create_small_df(spark, docs, "doc_id bigint, text string").repartition(
        num_partitions
    )
