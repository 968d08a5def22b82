"""Compute exact token counts for every prefix of a text, so truncation needs no re-encoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of that pair's text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So exactly
one token that ends a prefix is compatible with the last token of the preceding text, and

    count[end] = count[end - len(that token)] + 1.

Each prefix is counted as a standalone text: one that ends mid-word may need more tokens than the
whole word. Counts are delta-encoded, with one small integer per code point.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from cohortml.llm import arrays
from cohortml.llm.tokens import (
    ChunkCache,
    load_tokenizer,
    broadcast_tokenizer,
    get_worker_instance,
)

COUNT_SCHEMA = "doc_id bigint, n_bytes bigint, n_tokens bigint, chars_in_budget bigint, prefix_steps binary"

_STEP_TYPE = np.dtype("<i2")
_PAIR_CACHE_SIZE = 1 << 17

# The pre-tokenizer may need this many characters of lookahead to determine where a piece ends.
_LOOKAHEAD = 2


def count_prefix_tokens(
    documents: DataFrame, tokenizer: str | None = None, budget: int = 2048
) -> DataFrame:
    """Count the tokens in each ``text`` and all of its prefixes, returning ``COUNT_SCHEMA``.

    ``chars_in_budget`` is the length of the longest prefix with at most ``budget`` tokens. Use
    ``tokens_in_prefix`` and ``longest_prefix`` to query the stored ``prefix_steps``.

    No special tokens are added, and one that appears in the text counts as a single token, as in
    the tokenizer library. Null and empty texts have zero tokens. Every row is counted, including
    duplicates and rows with a null id. Extra columns are ignored. Raises ``ValueError`` unless the
    tokenizer is a plain byte-level BPE.
    """
    tokenizer_bc = broadcast_tokenizer(documents.sparkSession, tokenizer)
    if not tokenizer_bc.value["byte_level"]:
        raise ValueError(
            "Prefix counts need a byte-level BPE tokenizer without a normalizer"
        )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.bounded_batches(batches):
            steps = get_worker_instance(tokenizer_bc, PrefixCounter).steps(
                batch["text"]
            )
            steps_by_row = _unpack_steps(steps)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": arrays.byte_lengths(batch["text"]).astype(np.int64),
                    "n_tokens": [row_steps.sum() for row_steps in steps_by_row],
                    "chars_in_budget": [
                        _longest_prefix_within_budget(row_steps, budget)
                        for row_steps in steps_by_row
                    ],
                    "prefix_steps": steps,
                }
            )

    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.mapInArrow(count_batches, COUNT_SCHEMA)


def tokens_in_prefix(prefix_steps: Column | str, n_chars: Column | int) -> Column:
    """Return the token count of a text truncated to ``n_chars`` code points."""
    return _query_prefix_steps(
        lambda steps, length: steps[: max(length, 0)].sum(), prefix_steps, n_chars
    )


def longest_prefix(prefix_steps: Column | str, budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens."""
    return _query_prefix_steps(_longest_prefix_within_budget, prefix_steps, budget)


class PrefixCounter:
    """Computes prefix token counts by dynamic programming, caching each worker's distinct chunks."""

    def __init__(self, tokenizer_bc: Broadcast):
        tokenizer = load_tokenizer(tokenizer_bc)
        self._model = tokenizer.model
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self._can_follow = lru_cache(_PAIR_CACHE_SIZE)(self._encodes_to_itself)
        self._tables: dict[str, tuple[str, list, list[int]]] = {}
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        patterns_longest_first = map(
            re.escape, sorted(added_tokens, key=len, reverse=True)
        )
        self._special = re.compile("|".join(patterns_longest_first) or "(?!)")
        self._cache = ChunkCache(self._chunk_steps)

    def steps(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the token count delta at each code point of each text."""
        return self._cache.apply(texts)

    def _chunk_steps(self, uncached_chunks: pa.StringArray) -> pa.BinaryArray:
        chunks = uncached_chunks.to_pylist()
        offsets = arrays.lengths_to_offsets(list(map(len, chunks)))
        counts = np.fromiter(
            chain.from_iterable(map(self._chunk_counts, chunks)), np.int64
        )
        steps = np.diff(counts, prepend=0)
        steps[offsets[:-1]] = counts[offsets[:-1]]
        return arrays.to_binary_array(steps.astype(_STEP_TYPE), offsets)

    def _chunk_counts(self, chunk: str) -> list[int]:
        """Return the token count after each code point. Partial special tokens are plain text."""
        counts, base_count = [], 0
        for match in self._special.finditer(chunk):
            plain_counts = self._plain_counts(
                chunk[len(counts) : match.end() - 1], base_count
            )
            base_count = [base_count, *plain_counts][match.start() - len(counts)] + 1
            counts += [*plain_counts, base_count]
        return counts + self._plain_counts(chunk[len(counts) :], base_count)

    def _plain_counts(self, text: str, base_count: int) -> list[int]:
        """Return prefix counts for text without special tokens, offset by ``base_count``."""
        counts = []
        prev_start = 0
        prev_base_count = base_count
        for piece, (start, end) in self._split(text):
            counts_by_byte = self._piece_counts(piece, base_count)
            if len(piece) == end - start:
                counts += counts_by_byte
            else:
                next_bytes = text[start:end].encode()[1:] + b" "
                counts += [
                    n
                    for n, byte in zip(counts_by_byte, next_bytes)
                    if byte & 0xC0 != 0x80
                ]
            # Truncation can split a contraction or merge whitespace into the preceding run.
            if text[start] == "'" or (start and text[start - 1].isspace()):
                for prefix_end in range(start + 1, min(start + _LOOKAHEAD, end) + 1):
                    tail_pieces = self._split(text[prev_start:prefix_end])
                    tail_count = sum(
                        self._piece_counts(tail_piece, 0)[-1]
                        for tail_piece, _ in tail_pieces
                    )
                    counts[prefix_end - 1] = prev_base_count + tail_count
            prev_start = start
            prev_base_count = base_count
            base_count = counts_by_byte[-1]
        return counts

    def _piece_counts(self, piece: str, base_count: int) -> list[int]:
        """Return the token count after each byte of a piece, within which any bytes may merge.

        Reuses the DP table of the last piece with the same first byte, up to their common prefix.
        """
        get_token_id = self._vocabulary.get
        can_follow = self._can_follow
        cached_piece, last_tokens, counts = self._tables.get(piece[0]) or (
            "",
            [None],
            [0],
        )
        self._tables[piece[0]] = piece, last_tokens, counts
        common_prefix_len = [*map(eq, piece, cached_piece), False].index(False)
        del last_tokens[common_prefix_len + 1 :], counts[common_prefix_len + 1 :]
        for end in range(len(counts), len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = get_token_id(piece[start:end])
                if token is not None and can_follow(last_tokens[start], token):
                    break
            else:
                raise ValueError(f"The vocabulary cannot spell {piece[:end]!r}")
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return (
            [base_count + count for count in counts[1:]] if base_count else counts[1:]
        )

    def _encodes_to_itself(self, left: int | None, right: int) -> bool:
        pair = [right] if left is None else [left, right]
        text = "".join(map(self._model.id_to_token, pair))
        return [token.id for token in self._model.tokenize(text)] == pair


def _unpack_steps(prefix_steps: pa.Array) -> list[np.ndarray]:
    data, offsets = arrays.flatten_bytes(prefix_steps)
    return np.split(data.view(_STEP_TYPE), offsets[1:] // _STEP_TYPE.itemsize)[:-1]


def _longest_prefix_within_budget(steps: np.ndarray, budget: int) -> int:
    return np.flatnonzero(np.cumsum(steps) <= budget).max(initial=-1) + 1


def _query_prefix_steps(
    query_fn, prefix_steps: Column | str, argument: Column | int
) -> Column:
    """Apply ``query_fn(steps, argument)`` to each row, returning null for a null argument."""

    @arrow_udf("bigint")
    def query_udf(packed_steps: pa.Array, arguments: pa.Array) -> pa.Array:
        rows = zip(_unpack_steps(packed_steps), arguments.to_pylist())
        return pa.array(
            [None if n is None else query_fn(steps, n) for steps, n in rows], pa.int64()
        )

    return query_udf(prefix_steps, lit(argument))
