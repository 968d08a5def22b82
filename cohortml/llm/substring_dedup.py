"""Remove passages that already appear in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic, so shards are partitioned by content.
A window's anchor (minimizer) is the smallest hash among its shorter word n-grams. Identical windows
have the same anchor, and adjacent windows usually do too, so a document splits into short
overlapping passages, each of which can only have duplicates within its anchor's shard.

1. Count the documents per anchor. Passages whose anchor is unique to one document are not shuffled.
2. Deduplicate the remaining passages and shuffle them to their shards. To limit skew, passages with
   a hot anchor are split into single windows and partitioned by window hash.
3. Index each shard, query the index with the shard's passages, and emit the intervals where the
   matching statistics reach the window length.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    explode,
    struct,
    when,
    xxhash64,
)

from cohortml.llm import arrays
from cohortml.llm.documents import (
    DOCUMENT_KEY,
    join_document_results,
    select_keyed_texts,
)
from cohortml.llm.fm_index import FMIndex
from cohortml.llm.storage import Scratch, keep
from cohortml.llm.words import Words, rolling_hashes, split_words, hash_strings

WINDOW_WORDS = 13

# Target text size per FM-index, and the document count above which an anchor is a hot key.
SHARD_BYTES = 2 << 20
CROWDED_ANCHOR = 2048

_PASSAGE_SCHEMA = (
    "route bigint, passage string, doc_id bigint, text_hash bigint, start int"
)
_INTERVAL_SCHEMA = "route bigint, passage_hash bigint, from_doc bigint, to_doc bigint, offset int, length int"
_DEDUPED_TEXT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start:int,end:int>>"


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from each ``text`` the words in windows that also occur under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Each removed word's
    trailing whitespace is removed too; everything else is preserved. Adds ``n_words``,
    ``n_removed`` and ``removed_spans`` (half-open word ranges), replacing columns with those names.

    Every row is returned. A null text stays null and has zero words. Duplicates within a document,
    or across rows with the same ``doc_id``, are retained. Rows with a null id keep their text and
    do not affect other rows.
    """
    output_columns = ("text", "n_words", "n_removed", "removed_spans")
    deduped = _with_deduped_text(documents, window)
    return deduped.withColumns({name: col("text")[name] for name in output_columns})


def drop_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Like ``remove_repeats``, but add no columns and drop rows whose words were all removed."""
    deduped = _with_deduped_text(documents, window)
    deduped = deduped.filter("text.n_removed = 0 OR text.n_removed < text.n_words")
    return deduped.withColumn("text", col("text")["text"])


def repeated_spans(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``spans``: duplicate word ranges, which may overlap."""
    if window < 1:
        raise ValueError("window must be positive")
    texts = select_keyed_texts(documents).filter("doc_id IS NOT NULL")
    texts = texts.withColumn("holder", xxhash64(*DOCUMENT_KEY))
    with Scratch(documents.sparkSession, "substring-dedup") as scratch:
        shared_anchors = _find_shared_anchors(texts, window, scratch)
        passages = texts.join(shared_anchors.hint("shuffle_hash"), "holder").mapInArrow(
            partial(_extract_passages, window), _PASSAGE_SCHEMA
        )
        passages = scratch.write(
            passages.withColumn("passage_hash", xxhash64("passage"))
        )
        intervals = scratch.write(_find_repeated_intervals(passages, window))
        start = col("start") + col("offset")
        span = struct(start.alias("start"), (start + col("length")).alias("end"))
        spans = (
            passages.join(intervals.hint("shuffle_hash"), ["route", "passage_hash"])
            .filter("doc_id BETWEEN from_doc AND to_doc")
            .groupBy(*DOCUMENT_KEY)
            .agg(collect_set(span).alias("spans"))
        )
        return keep(spans, "repeated-spans")


def _with_deduped_text(documents: DataFrame, window: int) -> DataFrame:
    """Replace each document's ``text`` with a ``_DEDUPED_TEXT_SCHEMA`` struct."""

    @arrow_udf(_DEDUPED_TEXT_SCHEMA)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        slices = arrays.bounded_slices(arrays.byte_lengths(texts), arrays.BATCH_BYTES)
        return pa.concat_arrays(
            [_remove_spans(texts[rows], spans[rows]) for rows in slices]
        )

    joined = join_document_results(documents, repeated_spans(documents, window), "left")
    # Marked nondeterministic only to keep the optimizer from duplicating the UDF in a later filter.
    deduped_text = remove_spans_udf.asNondeterministic()(
        col("rows.text").cast("string"), "found.spans"
    )
    helper_columns = [col(f"found.{name}") for name in (*DOCUMENT_KEY, "spans")]
    return joined.withColumn("text", deduped_text).drop(*helper_columns)


def _find_shared_anchors(texts: DataFrame, window: int, scratch: Scratch) -> DataFrame:
    """Return the ``shared`` and hot (``crowded``) anchors for each hashed key (``holder``)."""
    anchor_lists = texts.select("holder", "text").mapInArrow(
        partial(_extract_anchors, window), "holder bigint, anchors array<bigint>"
    )
    doc_anchors = scratch.write(anchor_lists).select(
        "holder", explode(array_distinct("anchors")).alias("anchor")
    )
    anchor_counts = doc_anchors.groupBy("anchor").count().filter("count > 1")
    hot_anchor = when(col("count") > CROWDED_ANCHOR, col("anchor"))
    return scratch.write(
        scratch.join_summary(doc_anchors, anchor_counts, "anchor")
        .groupBy("holder")
        .agg(
            collect_set("anchor").alias("shared"),
            collect_set(hot_anchor).alias("crowded"),
        )
    )


def _find_repeated_intervals(passages: DataFrame, window: int) -> DataFrame:
    """Return each distinct passage's duplicate intervals and the ``doc_id`` range they apply to."""
    distinct_passages = passages.groupBy("route", "passage_hash", "passage").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )
    partitioned = distinct_passages.repartition("route").sortWithinPartitions("route")
    return partitioned.mapInArrow(
        partial(_search_shards, window, SHARD_BYTES), _INTERVAL_SCHEMA
    )


def _window_anchors(
    words: Words, hashes: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the first word index, window count and anchor of each passage."""
    anchor_words = (2 * window + 2) // 5 or 1
    n_candidates = window - anchor_words + 1
    min_hashes = rolling_hashes(hashes, anchor_words).view(np.int64)
    n_covered = 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    starts, counts = words.run_starts(window)
    anchors = min_hashes[starts]
    is_run_start = arrays.run_start_mask(anchors)
    is_run_start[arrays.lengths_to_offsets(counts)[:-1][counts > 0]] = True
    run_offsets = np.flatnonzero(is_run_start)
    # In periodic text one anchor can span any number of windows, so cap the passage length.
    run_idx, start, length = _split_ranges(
        starts[run_offsets], np.diff(run_offsets, append=len(starts)), n_candidates
    )
    return start, length, anchors[run_offsets][run_idx]


def _split_ranges(
    starts: np.ndarray, lengths: np.ndarray, max_length
) -> tuple[np.ndarray, ...]:
    """Split ranges into chunks of at most ``max_length``; return parent index, start and length."""
    max_length = np.broadcast_to(max_length, lengths.shape)
    counts = -(-lengths // max_length)
    parent_idx = arrays.lengths_to_parent_indices(counts)
    offsets = arrays.ranges(0, counts) * max_length[parent_idx]
    return (
        parent_idx,
        starts[parent_idx] + offsets,
        np.minimum(lengths[parent_idx] - offsets, max_length[parent_idx]),
    )


def _extract_anchors(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.bounded_batches(batches):
        words = split_words(batch["text"])
        starts, _, anchors = _window_anchors(words, hash_strings(words.values), window)
        anchor_lists = arrays.to_list_array(
            anchors, np.searchsorted(starts, words.offsets)
        )
        yield pa.record_batch({"holder": batch["holder"], "anchors": anchor_lists})


def _extract_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.bounded_batches(batches):
        words = split_words(batch["text"])
        hashes = hash_strings(words.values)
        starts, counts, anchors = _window_anchors(words, hashes, window)
        is_shared, is_hot = (
            pc.is_in(anchors, batch[name].flatten()).to_numpy(zero_copy_only=False)
            for name in ("shared", "crowded")
        )
        parent_idx, starts, counts = _split_ranges(
            starts, counts * is_shared, np.where(is_hot, 1, counts)
        )
        window_hashes = rolling_hashes(hashes, window).view(np.int64)[starts]
        lengths = counts + window - 1
        passage_words = words.values.take(arrays.ranges(starts, lengths))
        doc_idx = np.searchsorted(words.offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                "route": np.where(
                    is_hot[parent_idx], window_hashes, anchors[parent_idx]
                ),
                "passage": pc.binary_join(
                    arrays.to_list_array(
                        passage_words, arrays.lengths_to_offsets(lengths)
                    ),
                    " ",
                ),
                "doc_id": batch["doc_id"].take(doc_idx),
                "text_hash": batch["text_hash"].take(doc_idx),
                "start": (starts - words.offsets[doc_idx]).astype(np.int32),
            }
        )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split passages sorted by ``route`` into shards, keeping each route in a single shard."""
    pending = []
    for batch in arrays.bounded_batches(batches, "passage", shard_bytes):
        rows = pa.concat_batches([*pending, batch])
        routes = rows["route"].to_numpy()
        last_route_start = int(np.searchsorted(routes, routes[-1]))
        if last_route_start:
            yield rows[:last_route_start]
        pending = [rows[last_route_start:]]
    yield from pending


def _search_shards(
    window: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _split_into_shards(batches, shard_bytes):
        words = split_words(shard["passage"])
        encoded = words.values.dictionary_encode()
        symbols = encoded.indices.to_numpy()
        first_doc = shard["first_doc"].to_numpy()
        last_doc = shard["last_doc"].to_numpy()
        index = FMIndex(symbols, words.offsets, first_doc, len(encoded.dictionary))

        # Query each passage once for its first document, and once more for all later documents.
        duplicate_idx = np.flatnonzero(last_doc > first_doc)
        passage_idx = np.concatenate([np.arange(len(shard)), duplicate_idx])
        from_doc = np.append(first_doc, first_doc[duplicate_idx] + 1)
        to_doc = np.append(first_doc, last_doc[duplicate_idx])
        offsets = arrays.lengths_to_offsets(words.counts[passage_idx])
        query_symbols = symbols[
            arrays.ranges(words.offsets[passage_idx], words.counts[passage_idx])
        ]
        match_lengths = index.matching_statistics(
            query_symbols, offsets, from_doc, window
        )

        starts = np.flatnonzero(match_lengths)
        starts, ends = arrays.merge_spans(starts, starts + match_lengths[starts])
        query_idx = np.searchsorted(offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                "route": shard["route"].take(passage_idx[query_idx]),
                "passage_hash": shard["passage_hash"].take(passage_idx[query_idx]),
                "from_doc": from_doc[query_idx],
                "to_doc": to_doc[query_idx],
                "offset": (starts - offsets[query_idx]).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
            }
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    """Remove each text's word spans and return ``_DEDUPED_TEXT_SCHEMA`` structs."""
    words = split_words(texts)
    # Double the positions and add one to the ends, so adjacent spans are merged as well.
    doc_base = arrays.lengths_to_parent_indices(arrays.list_lengths(spans)) << 32
    starts, ends = (
        doc_base + 2 * spans.flatten().field(name).to_numpy()
        for name in ("start", "end")
    )
    starts, ends = arrays.merge_spans(starts, ends + 1)
    doc_idx = starts >> 32
    starts, ends = (
        ((bound - (doc_idx << 32)) // 2).astype(np.int32) for bound in (starts, ends)
    )

    data, offsets = arrays.flatten_bytes(texts)
    word_byte_offsets = np.append(words.byte_starts, len(data))
    byte_starts = word_byte_offsets[words.offsets[doc_idx] + starts]
    byte_ends = np.minimum(
        word_byte_offsets[words.offsets[doc_idx] + ends], offsets[doc_idx + 1]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(data)]]
    )
    remaining_bytes = data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    span_offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
    deduped_texts = arrays.strings(
        remaining_bytes,
        offsets - arrays.lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
    )
    return pa.StructArray.from_arrays(
        [
            pc.if_else(texts.is_valid(), deduped_texts, None),
            pa.array(words.counts),
            pa.array(np.diff(arrays.lengths_to_offsets(ends - starts)[span_offsets])),
            arrays.to_list_array(
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                span_offsets,
            ),
        ],
        ["text", "n_words", "n_removed", "removed_spans"],
    )
