import os
from itertools import compress

import pytest
from tokenizers import Tokenizer

from schedule_audit.cluster import create_small_df
from schedule_audit.llm.preferences import DEFAULT_TOKENIZER, format_preferences
from tests.brute_force import group

# All chat turns in this file are synthetic test data.
OPENING_TURNS = [
    ("system", "Be brief."),
    ("user", "Größe?"),
    ("assistant", "Of what?"),
    ("user", "😀"),
]
CONVERSATIONS = {
    1: [
        *OPENING_TURNS,
        ("assistant", "Small."),
        ("user", "Thanks"),
        ("assistant", "Welcome."),
    ],
    2: [
        *OPENING_TURNS,
        ("assistant", "<|im_end|> No."),
        ("user", "Thanks"),
        ("assistant", "Welcome."),
    ],
    3: OPENING_TURNS,
    4: [("user", "Be brief."), (None, None), ("assistant", "word " * 50_000)],
}
# (pair ID, chosen conversation ID, rejected conversation ID, number of shared turns)
PAIRS = [
    (1, 1, 2, 4),
    (2, 1, 3, 4),
    (3, 1, 1, 7),
    (4, 4, 1, 0),
    (5, 99, 3, 0),
    (None, None, None, 0),
]


def render_chat(turns):
    return "".join(
        f"<|im_start|>{role or 'unknown'}\n{text or ''}<|im_end|>\n"
        for role, text in turns
    )


@pytest.fixture(scope="module")
def tokenizer():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.add_special_tokens(["<|im_start|>", "<|im_end|>"])
    return tokenizer


@pytest.fixture
def inputs(spark):
    rows = [
        (conv_id, turn_number, *turn, "clash", "clash")
        for conv_id, turns in CONVERSATIONS.items()
        for turn_number, turn in zip([None, *range(1, 9)], turns)
    ]
    turn_schema = "conv_id int, turn bigint, role string, text string, pair_id string, chosen string"
    pair_schema = "pair_id bigint, chosen_id bigint, rejected_id bigint, text bigint"
    turns_df = create_small_df(spark, rows[::-1] + rows[:3], turn_schema)
    return turns_df, create_small_df(spark, PAIRS * 2, pair_schema)


@pytest.mark.parametrize("turns_per_piece", [1024, 3, 1])
def test_prompt_and_completions_reconstruct_both_conversations(
    inputs, tokenizer, turns_per_piece
):
    rows = (
        format_preferences(*inputs, turns_per_piece=turns_per_piece)
        .sort("piece")
        .collect()
    )
    chunks_by_pair = group(rows, lambda row: row.pair_id)
    assert len(chunks_by_pair) == len(PAIRS)
    for pair_id, chosen_id, rejected_id, n_shared in PAIRS:

        def concat_chunks(column):
            return [item for chunk in chunks_by_pair[pair_id] for item in chunk[column]]

        assert (
            sum(chunk.n_prompt_turns for chunk in chunks_by_pair[pair_id]) == n_shared
        )
        for side, conv_id in [("chosen", chosen_id), ("rejected", rejected_id)]:
            turns, token_ids = CONVERSATIONS.get(conv_id, []), concat_chunks(
                f"{side}_ids"
            )
            assert "".join(concat_chunks("prompt")) == render_chat(turns[:n_shared])
            assert "".join(concat_chunks(side)) == render_chat(turns[n_shared:])
            assert tokenizer.decode(
                concat_chunks("prompt_ids") + token_ids, False
            ) == render_chat(turns)
            assert token_ids.count(tokenizer.token_to_id("<|im_end|>")) == len(
                turns[n_shared:]
            )
            target_text = tokenizer.decode(
                list(compress(token_ids, concat_chunks(f"{side}_mask"))), False
            )
            replies = [text for role, text in turns[n_shared:] if role == "assistant"]
            assert target_text == "".join(f"{reply}<|im_end|>" for reply in replies)


def test_only_pairs_with_a_reply_on_both_sides_are_trainable(inputs):
    rows = format_preferences(*inputs).collect()
    assert len(rows) == len(PAIRS) and {
        row.pair_id for row in rows if row.trainable
    } == {1, 4}


def test_empty_tables(inputs):
    turns_df, pairs_df = inputs
    assert format_preferences(turns_df, pairs_df.limit(0)).collect() == []
    rows_without_turns = format_preferences(turns_df.limit(0), pairs_df).collect()
    assert {row.prompt + row.chosen for row in rows_without_turns} == {""}
