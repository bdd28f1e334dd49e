"""A Bloom filter column expression for filtering rows before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

MAX_FILTER_BYTES = 32 * 2**20
_KEYS_PER_WORD = 3


def bloom_might_contain(
    build_df: DataFrame, keys: Sequence[str], max_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Return a predicate that is true for rows whose `keys` may occur in `build_df`.

    There are no false negatives, provided the key types match. Null is treated as a regular value.
    The filter is built eagerly and never exceeds `max_bytes`. At the default size, the false
    positive rate is about 1% for up to 12 million keys and increases beyond that.
    """
    num_words = min(build_df.count() // _KEYS_PER_WORD + 1, max_bytes // 8)
    key_hash = xxhash64(*keys)
    word_index = (shiftrightunsigned(key_hash, 12) % num_words).cast("int")
    mask = _bit(key_hash).bitwiseOR(_bit(shiftright(key_hash, 6)))
    nonzero_words = (
        build_df.groupBy(word_index.alias("word"))
        .agg(bit_or(mask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    # A scalar subquery ships the bitmap to the tasks without inlining it in the query plan.
    bitmap = build_df.sparkSession.createDataFrame(
        pa.table({"words": [words]})
    ).scalar()
    return bitwise_not(get(bitmap, word_index)).bitwiseAND(mask) == 0


def _bit(position: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
    )
