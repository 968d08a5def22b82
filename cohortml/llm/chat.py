"""Format conversations for training, with a loss mask aligned by token offsets.

Each conversation is rendered to one string and tokenized once. The character spans of the
assistant's messages are then mapped to token spans by binary search. Tokenizing turn by turn could
produce different tokens from those the model sees at inference time.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit

from cohortml.llm import arrays
from cohortml.llm.tokens import (
    Decoder,
    Encoder,
    broadcast_tokenizer,
    get_worker_instance,
)
from cohortml.runtime import arrow_schema

FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, overflow int, n_turns bigint, formatted string, "
    "input_ids array<int>, loss_mask array<boolean>"
)
DECODED_SCHEMA = (
    "conv_id bigint, part bigint, overflow int, turns array<struct<role:string,text:string>>, "
    "loss_text string, formatted_chars bigint"
)

# Longer conversations are split into parts of this many turn numbers and spread across tasks.
TURNS_PER_PART = 1024

_BATCH_CHARS = 1 << 20
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``turn_start``, the role, ``text_start``, the text and ``turn_end``.

    The three markers become special tokens. Roles and texts are escaped by doubling backslashes
    and inserting a backslash after the first character of each marker and ``reserved`` string.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self):
        if len(set(self.markers)) < 3:
            raise ValueError("The three markers must differ")
        if any(
            len(token) < 2 or "\\" in token for token in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "A control string needs two characters, and must have no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for token in (*self.markers, *self.reserved):
            while token in text:
                text = text.replace(token, f"{token[0]}\\{token[1:]}")
        return text

    def unescape(self, text: str) -> str:
        return _ESCAPED.sub(r"\1", text)

    def render(self, turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns, returning the string and the ``trained_role`` text spans."""
        parts, spans, length = [], [], 0
        for role, text in turns:
            header = self.turn_start + self.escape(role) + self.text_start
            body = self.escape(text)
            if role == self.trained_role:
                spans.append((length + len(header), length + len(header) + len(body)))
            parts.append(header + body + self.turn_end)
            length += len(parts[-1])
        return "".join(parts), spans

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation back into (role, text) turns."""
        turns = re.findall(
            "(.*?)".join(map(re.escape, self.markers)), formatted, re.DOTALL
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer: str | None = None,
    train_on_turn_end: bool = False,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to ``FORMATTED_SCHEMA``.

    The loss mask covers the trained role's texts, plus their end markers if ``train_on_turn_end``.
    Each conversation yields one row with ``part`` 0, unless it has turn numbers outside 0 to 1,023.
    Concatenating its parts then gives exactly the unsplit result, since no token crosses a marker.

    Null roles and texts are treated as empty, and null turns sort first in part 0. Rows with
    duplicate turn numbers are all kept, ordered by role and text. If they push a part beyond 1,024
    turns, it continues in additional rows numbered by ``overflow``. Rows with a null ``conv_id``
    form one conversation. Extra columns are ignored, and empty input produces no rows.
    """
    shared = broadcast_tokenizer(turns.sparkSession, tokenizer, template.markers)
    text_cols = [
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    ]
    part = floor(coalesce("turn", lit(0)) / TURNS_PER_PART)
    sorted_df = (
        turns.select(col("conv_id").cast("long"), part, "turn", *text_cols)
        .toDF("conv_id", "part", "turn", "role", "text")
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", "turn", "role", "text")
    )
    format_fn = partial(
        _format_batches,
        shared,
        template,
        train_on_turn_end,
        arrow_schema(FORMATTED_SCHEMA),
    )
    return sorted_df.mapInArrow(format_fn, FORMATTED_SCHEMA)


def decode_conversations(
    formatted_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer: str | None = None,
) -> DataFrame:
    """Decode token IDs and loss masks to ``DECODED_SCHEMA``, showing what the model will see."""
    shared = broadcast_tokenizer(formatted_df.sparkSession, tokenizer, template.markers)
    encoded_df = formatted_df.select(
        "conv_id", "part", "overflow", "input_ids", "loss_mask"
    )
    decode_fn = partial(_decode_batches, shared, template, arrow_schema(DECODED_SCHEMA))
    return encoded_df.mapInArrow(decode_fn, DECODED_SCHEMA)


def overlap_mask(token_spans: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Mark the tokens that overlap any span. Both inputs are sorted, half-open (n, 2) arrays."""
    spans = spans[spans[:, 0] < spans[:, 1]]
    start_idx = np.searchsorted(token_spans[:, 1], spans[:, 0], "right")
    end_idx = np.searchsorted(token_spans[:, 0], spans[:, 1], "left")
    n_starts, n_ends = (
        np.bincount(idx, minlength=len(token_spans) + 1) for idx in (start_idx, end_idx)
    )
    return np.cumsum(n_starts - n_ends)[:-1] > 0


class _RenderedConversation(NamedTuple):
    key: tuple
    n_turns: int
    text: str
    spans: list[tuple[int, int]]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list]]:
    """Yield the (conv_id, part, overflow) key and the (role, text) turns of each output row."""
    columns = ["conv_id", "part", "role", "text"]
    rows = (
        row
        for batch in batches
        for row in zip(*batch.select(columns).to_pydict().values())
    )
    for key, group in groupby(rows, itemgetter(0, 1)):
        for overflow, turns in enumerate(batched(group, TURNS_PER_PART)):
            yield (*key, overflow), [turn[2:] for turn in turns]


def _render_conversations(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[_RenderedConversation]]:
    """Render the output rows to text and yield them in groups sized for batch tokenization."""
    group, n_chars = [], 0
    for key, turns in _parts(batches):
        group.append(_RenderedConversation(key, len(turns), *template.render(turns)))
        n_chars += len(group[-1].text)
        if n_chars >= _BATCH_CHARS:
            yield group
            group, n_chars = [], 0
    if group:
        yield group


def _format_batches(
    shared: Broadcast,
    template: ChatTemplate,
    train_on_turn_end: bool,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    marker_len = len(template.turn_end) if train_on_turn_end else 0
    for group in _render_conversations(template, batches):
        keys, n_turns, texts, spans = map(list, zip(*group))
        ids, offsets, token_spans = get_worker_instance(
            shared, Encoder
        ).encode_with_offsets(texts)
        offset_spans = zip(accumulate(map(len, texts), initial=0), spans)
        loss_spans = (
            (base + start, base + end + marker_len)
            for base, row_spans in offset_spans
            for start, end in row_spans
        )
        mask = overlap_mask(token_spans, np.fromiter(loss_spans, (np.int64, 2)))
        encoded = arrays.to_list_array(
            ids.astype(np.int32), offsets
        ), arrays.to_list_array(mask, offsets)
        yield pa.record_batch([*zip(*keys), n_turns, texts, *encoded], schema=schema)


def _decode_batches(
    shared: Broadcast,
    template: ChatTemplate,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        decoder = get_worker_instance(shared, Decoder)
        ids = batch["input_ids"].flatten().to_numpy()
        mask = batch["loss_mask"].flatten().to_numpy(zero_copy_only=False)
        offsets = arrays.lengths_to_offsets(arrays.list_lengths(batch["input_ids"]))
        texts = decoder.decode(ids, offsets)
        loss_texts = decoder.decode(ids[mask], arrays.lengths_to_offsets(mask)[offsets])
        decoded = (
            map(template.parse, texts),
            map(template.unescape, loss_texts),
            map(len, texts),
        )
        keys = batch.select(["conv_id", "part", "overflow"]).columns
        yield pa.record_batch([*keys, *map(list, decoded)], schema=schema)
