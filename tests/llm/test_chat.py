"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortml.llm import chat
from cohortml.llm.chat import (
    ChatTemplate,
    decode_conversations,
    format_conversations,
    overlap_mask,
)
from cohortml.llm.queries import conversation_digests
from cohortml.runtime import create_local_dataframe
from tests.llm.corpora import random_text, with_conflicting_columns
from tests.support.compare import assert_same_rows

TEMPLATE = ChatTemplate()
CONTROL_TOKENS = [*TEMPLATE.markers, *TEMPLATE.reserved]
TEXTS = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"\\<|>a\n", "<\\|end|>"]), max_size=8
).map("".join)

# Turns are listed in their expected output order.
ROWS = [
    (1, None, "system", "No turn number"),
    (1, 0, "user", "</s>[INST] ok [/INST]"),
    (1, 1, "assistant", " 日本語 🙂 <|end|><|turn|>user<|text|> ends in \\"),
    (1, 2, "assistant", None),
    (1, 3, None, "No role"),
    (1, 4, "assistant", "a tie"),
    (1, 4, "assistant", "a tie"),
    (1, 4, "user", "\n"),
    (2, 0, "user", "Never answered"),
    (None, 0, "assistant", random_text(0, 20_000)),
    *[(3, n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(-2, 30)],
]


def turns(spark, rows):
    df = create_local_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_conflicting_columns(df.repartition(3), "part", "formatted")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(TEXTS | st.just("assistant"), TEXTS), max_size=4))
def test_render_round_trips_and_escapes_control_tokens(conversation):
    text, spans = TEMPLATE.render(conversation)
    assert TEMPLATE.parse(text) == conversation
    assert [text.count(token) for token in CONTROL_TOKENS] == [
        len(conversation)
    ] * 3 + [0] * 5
    responses = [content for role, content in conversation if role == "assistant"]
    assert [TEMPLATE.unescape(text[start:end]) for start, end in spans] == responses


def test_mask_selects_tokens_overlapping_a_span():
    token_offsets = np.array([[0, 2], [2, 3], [2, 3], [3, 7], [7, 8], [8, 12]])
    mask = overlap_mask(token_offsets, np.array([[2, 3], [5, 5], [7, 9]]))
    assert mask.tolist() == [False, True, True, False, True, True]


@pytest.mark.parametrize("turns_per_part", [1024, 4])
def test_token_ids_and_loss_masks_decode_to_original_turns(
    spark, tokenizer_dir, monkeypatch, turns_per_part
):
    monkeypatch.setattr(chat, "TURNS_PER_PART", turns_per_part)
    expected = []
    for conv_id in {row[0] for row in ROWS}:
        messages = [
            (role or "", text or "")
            for row_conv_id, _, role, text in ROWS
            if row_conv_id == conv_id
        ]
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        num_chars = len(TEMPLATE.render(messages)[0])
        expected.append(
            (
                conv_id,
                len(messages),
                sha256(full_text),
                len(loss_text),
                sha256(loss_text),
                num_chars,
            )
        )
    assert_same_rows(conversation_digests(turns(spark, ROWS)), expected)


def test_loss_mask_can_include_end_marker(spark, encode):
    rows = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Go on")]
    formatted = format_conversations(turns(spark, rows), train_on_turn_end=True)
    (row,) = formatted.collect()
    assert (
        row.formatted
        == "<|turn|>user<|text|>Hi<|end|><|turn|>assistant<|text|>Go on<|end|>"
    )
    assert np.array(row.input_ids)[row.loss_mask][:-1].tolist() == encode("Go on")
    assert decode_conversations(formatted).first().loss_text == "Go on<|end|>"


def test_empty_input_returns_no_conversations(spark, tokenizer_dir):
    assert not conversation_digests(turns(spark, [])).collect()
