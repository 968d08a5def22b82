"""Build a positional inverted index of a corpus and run exact phrase and proximity searches on it.

The index is partitioned by document. Each row is a segment covering a few megabytes of complete
texts, with a sorted postings list per term. Frequent terms are therefore spread across all
segments, and neither indexing nor searching requires a shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, coalesce, col, inline, lit

from cohortml.llm import arrays
from cohortml.llm.documents import select_keyed_texts
from cohortml.llm.storage import write_table
from cohortml.llm.words import NON_PUNCTUATION, split_words
from cohortml.runtime import new_run_dir

INDEX_SCHEMA = (
    "doc_id array<bigint>, text_hash array<bigint>, n_words array<bigint>, "
    "terms array<string>, frequencies array<int>, positions binary"
)
MATCH_SCHEMA = (
    "doc_id bigint, text_hash bigint, item_id string, start bigint, end bigint"
)

# Items are broadcast in blocks of this many characters; each block requires one index scan.
ITEM_BLOCK_CHARS = 4 << 20

# Number of candidate matches that a task holds in memory at once.
_CANDIDATE_BATCH_SIZE = 1 << 20

# A term id or item index is packed into the high bits of an int64, and a position into the low bits.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def build_index(documents: DataFrame, path: str) -> DataFrame:
    """Index the full ``text`` of every row into the new directory ``path`` and return the segments.

    Text is split into terms on ASCII punctuation and whitespace, with A-Z lower-cased. A null text
    has no terms. Use ``spark.read.parquet(path)`` to reload the index.
    """
    return write_table(
        select_keyed_texts(documents).mapInArrow(_build_segments, INDEX_SCHEMA), path
    )


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``n_words`` per indexed row, without reading postings."""
    return index.select(inline(arrays_zip("doc_id", "text_hash", "n_words")))


def search(
    index: DataFrame, items: DataFrame, window: int | None = None, slop: int = 0
) -> DataFrame:
    """Search the indexed documents for phrases from ``items`` (``item_id``, ``text``).

    A phrase is any ``window`` consecutive words of an item, or the whole item if it is shorter or
    ``window`` is None. A match starts at the phrase's first word and advances to the next occurrence
    of each subsequent word, skipping at most ``slop`` other words in total.

    Returns ``MATCH_SCHEMA``: half-open spans of word positions, with overlapping matches of the same
    item merged. Items without words match nothing. A null ``item_id`` becomes an empty string.
    """
    if slop < 0 or (window is not None and window < 1):
        raise ValueError("window must be positive, and slop must not be negative")
    spark = index.sparkSession
    path = new_run_dir(spark, "phrase-matches")
    for block in _split_item_blocks(items):
        block_broadcast = spark.sparkContext.broadcast(block)
        block_matches = index.mapInArrow(
            partial(_search_segments, block_broadcast, window, slop), MATCH_SCHEMA
        )
        matches = write_table(block_matches, path, mode="append")
        block_broadcast.destroy()
    return matches


def _split_item_blocks(items: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """Yield the items in one or more blocks. Only a single-item block can exceed the size limit."""
    columns = [
        coalesce(col(name).cast("string"), lit("")) for name in ("item_id", "text")
    ]
    block, block_chars = [], 0
    for item_id, text in items.select(*columns).toLocalIterator():
        item_chars = len(item_id) + len(text) + 1
        if block and block_chars + item_chars > ITEM_BLOCK_CHARS:
            yield block
            block, block_chars = [], 0
        block.append((item_id, text))
        block_chars += item_chars
    yield block


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.bounded_batches(batches):
        words = split_words(batch["text"], NON_PUNCTUATION, lower=True)
        encoded = words.values.dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        postings = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids)))
        columns = {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_words": words.counts,
            "terms": encoded.dictionary,
            "frequencies": np.bincount(term_ids).astype(np.int32),
        }
        segment = {
            name: arrays.to_list_array(value, [0, len(value)])
            for name, value in columns.items()
        }
        positions = arrays.to_binary_array(postings.astype("<u4"), [0, len(postings)])
        yield pa.record_batch({**segment, "positions": positions})


def _search_segments(
    block: Broadcast, window: int | None, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids = pa.array([item_id for item_id, _ in block.value], pa.string())
    texts = pa.array([text for _, text in block.value], pa.string())
    vocabulary, phrase_groups = _build_phrases(texts, window)
    for batch in batches:
        for row in range(len(batch)):
            segment = _Segment(batch, row)
            segment_term_ids = segment.term_numbers(vocabulary)
            for phrase_items, phrases in phrase_groups:
                item_idx, start, end = segment.find(
                    phrase_items, segment_term_ids[phrases], slop
                )
                doc_idx = segment.document_at(start)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row].values.take(doc_idx),
                        "text_hash": batch["text_hash"][row].values.take(doc_idx),
                        "item_id": item_ids.take(item_idx),
                        "start": start - segment.document_offsets[doc_idx],
                        "end": end - segment.document_offsets[doc_idx],
                    }
                )


def _build_phrases(texts: pa.Array, window: int | None) -> tuple[pa.Array, list]:
    """Return the item vocabulary and each phrase's item index and term ids, grouped by length."""
    words = split_words(texts, NON_PUNCTUATION, lower=True)
    encoded = words.values.dictionary_encode()
    phrase_lengths = (
        words.counts if window is None else np.minimum(words.counts, window)
    )
    phrase_groups = []
    for length in np.unique(phrase_lengths[phrase_lengths > 0]):
        phrase_counts = np.where(phrase_lengths == length, words.counts - length + 1, 0)
        starts = arrays.ranges(words.offsets[:-1], phrase_counts)
        ngrams = np.lib.stride_tricks.sliding_window_view(
            encoded.indices.to_numpy(), length
        )
        phrase_groups.append(
            (arrays.lengths_to_parent_indices(phrase_counts), ngrams[starts])
        )
    return encoded.dictionary, phrase_groups


class _Segment:
    """One row of the index, with its postings as a sorted array of packed (term id, position) keys."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self.document_offsets = arrays.lengths_to_offsets(
            batch["n_words"][row].values.to_numpy()
        )
        self._terms = batch["terms"][row].values
        self._frequencies = batch["frequencies"][row].values.to_numpy().astype(np.int64)
        self._list_starts = arrays.lengths_to_offsets(self._frequencies)
        positions = np.frombuffer(batch["positions"][row].as_buffer(), "<u4")
        postings = (
            arrays.lengths_to_parent_indices(self._frequencies) << _POSITION_BITS
            | positions
        )
        self._postings = np.append(postings, len(self._terms) << _POSITION_BITS)

    def term_numbers(self, terms: pa.Array) -> np.ndarray:
        """Return each term's id in this segment, or -1 if it is absent."""
        return pc.index_in(terms, self._terms).fill_null(-1).to_numpy()

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.document_offsets, positions, "right") - 1

    def find(
        self, phrase_items: np.ndarray, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Match equal-length phrases and return the item index, start and end of each merged span."""
        has_all_terms = (phrases >= 0).all(axis=1)
        phrase_items = phrase_items[has_all_terms]
        phrases = phrases[has_all_terms]
        candidate_counts = self._frequencies[phrases].min(axis=1) * (slop + 1)
        starts = ends = np.empty(0, np.int64)
        for rows in arrays.bounded_slices(candidate_counts, _CANDIDATE_BATCH_SIZE):
            phrase_idx, start = self._intersect(phrases[rows], slop)
            phrase_idx, start, end = self._confirm(
                phrases[rows], phrase_idx, start, slop
            )
            item_prefix = phrase_items[rows][phrase_idx] << _POSITION_BITS
            starts = np.append(starts, item_prefix | start)
            ends = np.append(ends, item_prefix | end)
            starts, ends = arrays.merge_spans(starts, ends)
        return starts >> _POSITION_BITS, starts & _POSITION_MASK, ends & _POSITION_MASK

    def _intersect(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate starts by intersecting offset-adjusted postings lists, rarest term first."""
        frequency_order = np.argsort(self._frequencies[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
        counts = self._frequencies[rarest_terms]
        phrase_idx = arrays.lengths_to_parent_indices(counts)
        positions = (
            self._postings[arrays.ranges(self._list_starts[rarest_terms], counts)]
            & _POSITION_MASK
        )
        start = np.maximum(
            (positions - frequency_order[phrase_idx, 0])[:, None] - np.arange(slop + 1),
            0,
        )
        candidates = np.sort(phrase_idx[:, None] << _POSITION_BITS | start, axis=None)
        candidates = candidates[arrays.run_start_mask(candidates)]
        phrase_idx = candidates >> _POSITION_BITS
        start = candidates & _POSITION_MASK
        for offsets in frequency_order.T[1:]:
            offset = offsets[phrase_idx]
            within_slop = (
                self._next(phrases[phrase_idx, offset], start + offset)
                <= start + offset + slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        return phrase_idx, start

    def _confirm(self, phrases, phrase_idx, start, slop: int) -> tuple[np.ndarray, ...]:
        """Return the candidates whose terms occur in order within one document, with end positions."""
        document_end = self.document_offsets[self.document_at(start) + 1]
        max_end = np.minimum(start + phrases.shape[1] + slop, document_end)
        end = start
        for terms in phrases.T:
            end = np.minimum(self._next(terms[phrase_idx], end), max_end) + 1
        is_match = (end <= max_end) & (
            self._next(phrases[phrase_idx, 0], start) == start
        )
        return phrase_idx[is_match], start[is_match], end[is_match]

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position.

        If there is none, the result is past the end of the segment.
        """
        term_prefix = terms.astype(np.int64) << _POSITION_BITS
        return (
            self._postings[np.searchsorted(self._postings, term_prefix | positions)]
            - term_prefix
        )
