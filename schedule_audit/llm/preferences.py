"""Format chosen/rejected conversation pairs for preference training."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)
from tokenizers import Tokenizer

from schedule_audit.cluster import limit_arrow_batch_size, materialize
from schedule_audit.llm.arrays import CHUNK_BYTES, chunk_by_size
from schedule_audit.operators.joins import lookup_join, sparse_join

PAIR_COLUMNS = ("pair_id", "chosen_id", "rejected_id")
TURNS_PER_CHUNK = 1024
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PARTS = ("prompt", "chosen", "rejected")
_TOKENS_SCHEMA = (
    "prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected_ids array<int>, rejected_mask array<boolean>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders each turn as `start`, role, newline, text, `end`, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def render(self, turns_col: str) -> Column:
        """Render an array column of turns as a single string."""
        start = lit(self.start)
        newline = lit("\n")
        end = lit(f"{self.end}\n")
        rendered = transform(
            turns_col, lambda t: concat(start, t["role"], newline, t["text"], end)
        )
        return concat_ws("", rendered)


def format_preferences(
    turns: DataFrame,
    pairs: DataFrame,
    tokenizer_file: str | None = None,
    template: ChatTemplate = ChatTemplate(),
    turns_per_piece: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Split each pair into a prompt (the common prefix of turns) and two completions.

    `turns` has `conv_id`, `turn` (zero-based), `role` and `text`; `pairs` has the `PAIR_COLUMNS`.
    Returns the pair columns with `piece`, `n_prompt_turns`, the rendered `prompt`, `chosen` and
    `rejected`, their token ids, and a loss mask per completion that covers the text and end token
    of the trained role's turns. `trainable` is true if both masks contain a true value.

    A pair normally yields one row, with `piece` 0. To bound task memory, turns numbered
    `turns_per_piece` or higher go into additional chunks, to be concatenated in `piece` order.

    Turns are sorted by number (nulls first), role and text, and compared by role and text. Null
    text is treated as empty. Turns and pairs are deduplicated, a missing conversation has no turns,
    and other columns are dropped. Special tokens missing from the tokenizer get the next free ids.
    Special tokens inside a text are encoded as plain text, so it cannot inject a turn into the ids.
    The tokenizer defaults to `DEFAULT_TOKENIZER` in the `TOKENIZER_DIR` directory.
    """
    chunks_df = materialize(
        _collect_pair_turns(turns, pairs, template, turns_per_piece)
    )
    divergence_df = (
        chunks_df.groupBy(*PAIR_COLUMNS)
        .agg(
            expr("min(piece) FILTER (WHERE differs) AS fork"),
            F.max("piece").alias("last"),
        )
        .filter("fork < last")
    )
    prefix_length = expr("if(piece > fork, 0, shared)")
    split_df = sparse_join(
        chunks_df, divergence_df, PAIR_COLUMNS, match_nulls=True
    ).select(
        *PAIR_COLUMNS,
        "piece",
        prefix_length.alias("n_prompt_turns"),
        F.slice("chosen", 1, prefix_length).alias("prompt"),
        *(
            F.slice(side, prefix_length + 1, size(side)).alias(side)
            for side in _PARTS[1:]
        ),
        "size",
    )
    limit_arrow_batch_size(turns.sparkSession)
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    broadcast_tokenizer = turns.sparkSession.sparkContext.broadcast(
        Path(path).read_text(encoding="utf-8")
    )

    def encode(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        encoder = _Encoder(broadcast_tokenizer.value, template)
        for sizes, *parts in batches:
            for row_slice in chunk_by_size(sizes.to_numpy(), CHUNK_BYTES):
                prompt, chosen, rejected = (
                    encoder.encode(part[row_slice]) for part in parts
                )
                field_names = [field.split()[0] for field in _TOKENS_SCHEMA.split(", ")]
                yield pa.StructArray.from_arrays(
                    [prompt[0], *chosen, *rejected], field_names
                )

    chosen_trainable, rejected_trainable = (
        array_contains(f"{s}_mask", True) for s in _PARTS[1:]
    )
    return (
        split_df.select(
            "*", inline(array(arrow_udf(encode, _TOKENS_SCHEMA)("size", *_PARTS)))
        )
        .withColumns({part: template.render(part) for part in _PARTS})
        .withColumn("trainable", chosen_trainable & rejected_trainable)
        .drop("size")
    )


def _collect_pair_turns(
    turns: DataFrame, pairs: DataFrame, template: ChatTemplate, turns_per_piece: int
) -> DataFrame:
    """Collect the chosen and rejected turns for each pair and `piece`.

    `shared` is the length of their common prefix, and `differs` is true if they are not identical.
    """
    pairs = pairs.select(*PAIR_COLUMNS).distinct()
    pair_conversations = pairs.withColumn(
        "conv_id", explode(array_distinct(array(*PAIR_COLUMNS[1:])))
    )
    normalized_turns = turns.select(
        col("conv_id").cast(pair_conversations.schema["conv_id"].dataType),
        "turn",
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )

    def collect_conversation(side: str) -> Column:
        side_turn = when(
            col("conv_id") == col(f"{side}_id"), struct("turn", "role", "text")
        )
        sorted_turns = sort_array(collect_set(side_turn))
        return transform(sorted_turns, lambda turn: turn.dropFields("turn")).alias(side)

    turns_equal = zip_with(
        "chosen", "rejected", lambda left, right: left.eqNullSafe(right)
    )
    first_mismatch = array_position(array_append(turns_equal, False), False)
    text_bytes = zeroifnull(F.sum(octet_length("text")))
    return (
        lookup_join(normalized_turns, pair_conversations, ["conv_id"], "inner")
        .unionByName(pairs, allowMissingColumns=True)
        .groupBy(
            *PAIR_COLUMNS, expr(f"greatest(turn DIV {turns_per_piece}, 0) AS piece")
        )
        .agg(*map(collect_conversation, _PARTS[1:]), text_bytes.alias("size"))
        .withColumn("shared", first_mismatch.cast("int") - 1)
        .withColumn("differs", col("chosen") != col("rejected"))
    )


class _Encoder:
    def __init__(self, tokenizer_json: str, template: ChatTemplate):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.trained_role = template.trained_role
        self.tokenizer.add_special_tokens([template.start, template.end])
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.start, self.end = map(
            self.tokenizer.token_to_id, (template.start, template.end)
        )
        self.line_feed = self._ids("\n")

    def encode(self, conversations: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the token ids and loss mask for each array of turns."""
        all_ids, masks = [], []
        for turns in conversations.to_pylist():
            ids, mask = [], []
            for turn in turns:
                header = [self.start, *self._ids(turn["role"]), *self.line_feed]
                body = [*self._ids(turn["text"]), self.end]
                ids += header + body + self.line_feed
                mask_values = [False, turn["role"] == self.trained_role, False]
                mask += np.repeat(
                    mask_values, [len(header), len(body), len(self.line_feed)]
                ).tolist()
            all_ids.append(ids)
            masks.append(mask)
        return pa.array(all_ids, pa.list_(pa.int32())), pa.array(
            masks, pa.list_(pa.bool_())
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids
