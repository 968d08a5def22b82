"""Compressed storage for token ids, with random access to individual documents.

Each document is one zstandard frame. Short frames compress poorly on their own, so all frames share
a dictionary trained on a sample. A store is a directory of three Parquet tables:

``dictionary``  one row: the dictionary, its SHA-256 and the width of a token id in bytes
``blocks``      groups of documents in ascending ``doc_id`` order: their concatenated frames, each
                frame's offset and token count, and the hash of the required dictionary
``shards``      one row per write task, with its global token offset. This table is written last.
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)

from cohortml.llm import arrays
from cohortml.llm.documents import DOCUMENT_KEY, sample_by_hash, select_keyed_texts
from cohortml.llm.storage import write_table
from cohortml.llm.tokens import (
    ID_TYPE,
    Encoder,
    load_tokenizer,
    broadcast_tokenizer,
    get_worker_instance,
)
from cohortml.runtime import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# Target size of a block's frames, and maximum size of a text sampled for dictionary training.
BLOCK_BYTES = 256 << 10
_MAX_SAMPLE_TEXT_BYTES = 8 << 10

_DICTIONARY_SCHEMA = "dictionary binary, sha256 string, id_bytes int"
_SHARD_SCHEMA = "shard int, shard_start bigint, n_documents bigint, n_ids bigint"
_BLOCK_SCHEMA = (
    "first_doc_id bigint, last_doc_id bigint, start_in_shard bigint, doc_ids array<bigint>, "
    "n_tokens array<bigint>, frame_offsets array<bigint>, frames binary, dictionary_sha256 string"
)


def write_tokens(
    documents: DataFrame,
    path: str,
    end_id: int,
    tokenizer: str | None = None,
    sample_documents: int = 2_000,
    dictionary_bytes: int = 110 << 10,
    level: int = 3,
) -> None:
    """Tokenize each ``text`` without truncation, append ``end_id``, and write a store at ``path``.

    The dictionary is trained on up to ``sample_documents`` texts of at most 8 KiB each. A null or
    empty text is stored as just ``end_id``. No rows are dropped: null ``doc_id`` values sort first,
    and duplicates are ordered by text hash. An empty input produces an empty store. Extra columns
    are ignored, and an existing store is never overwritten.
    """
    spark = documents.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer)
    texts_df = select_keyed_texts(documents)
    max_id = max(end_id, *load_tokenizer(tokenizer_bc).get_vocab().values())
    id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    short_texts_df = texts_df.filter(octet_length("text") <= _MAX_SAMPLE_TEXT_BYTES)
    sample = sample_by_hash(
        short_texts_df, struct(*DOCUMENT_KEY), sample_documents
    ).collect()
    ids, offsets = Encoder(tokenizer_bc).encode(
        pa.array([row.text for row in sample], "string"), end_id
    )
    dictionary = _train_dictionary(
        arrays.to_binary_array(ids.astype(id_type), offsets), dictionary_bytes, level
    )
    dictionary_rows = [
        (dictionary, hashlib.sha256(dictionary).hexdigest(), id_type.itemsize)
    ]
    write_table(
        create_local_dataframe(spark, dictionary_rows, _DICTIONARY_SCHEMA),
        f"{path}/dictionary",
    )

    sorted_df = texts_df.repartitionByRange(*DOCUMENT_KEY).sortWithinPartitions(
        *DOCUMENT_KEY
    )
    compress = partial(
        _blocks, tokenizer_bc, end_id, id_type, dictionary, level, BLOCK_BYTES
    )
    blocks_df = sorted_df.mapInArrow(compress, _BLOCK_SCHEMA).withColumn(
        "shard", spark_partition_id()
    )
    write_table(
        _compute_shard_offsets(write_table(blocks_df, f"{path}/blocks")),
        f"{path}/shards",
    )


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read all documents in a store, or a small set of ``doc_ids``, as ``DOCUMENT_SCHEMA``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian 32-bit
    integers. Only the requested frames are decompressed. A dictionary mismatch raises an error.
    """
    dictionary_row = (
        spark.read.schema(_DICTIONARY_SCHEMA).parquet(f"{path}/dictionary").first()
    )
    shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    blocks_df = spark.read.schema(f"{_BLOCK_SCHEMA}, shard int").parquet(
        f"{path}/blocks"
    )
    if doc_ids is not None:
        predicates = [
            (col("first_doc_id") <= doc_id) & (col("last_doc_id") >= doc_id)
            for doc_id in doc_ids
        ]
        blocks_df = blocks_df.filter(reduce(or_, predicates, lit(False)))
    decompress = partial(
        _decompress_documents,
        bytes(dictionary_row.dictionary),
        f"<u{dictionary_row.id_bytes}",
        doc_ids,
    )
    return blocks_df.join(broadcast(shards_df), "shard").mapInArrow(
        decompress, DOCUMENT_SCHEMA
    )


def _train_dictionary(samples: pa.BinaryArray, size: int, level: int) -> bytes:
    """Train a zstandard dictionary, falling back to the raw samples if there are too few."""
    samples = samples.to_pylist()
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _compute_shard_offsets(blocks_df: DataFrame) -> DataFrame:
    shard_sizes = blocks_df.select(
        "shard", explode("n_tokens").alias("n_tokens")
    ).groupBy("shard")
    shard_sizes = sorted(shard_sizes.agg(count("*"), F.sum("n_tokens")).collect())
    starts = arrays.lengths_to_offsets([n_ids for _, _, n_ids in shard_sizes]).tolist()
    rows = [
        (shard, start, *counts) for (shard, *counts), start in zip(shard_sizes, starts)
    ]
    return create_local_dataframe(blocks_df.sparkSession, rows, _SHARD_SCHEMA).coalesce(
        1
    )


def _blocks(
    shared: Broadcast,
    end_id: int,
    id_type: np.dtype,
    dictionary: bytes,
    level: int,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(
        level, dict_data=zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
    )
    digest = hashlib.sha256(dictionary).hexdigest()
    tokens_written = 0
    for batch in arrays.bounded_batches(batches):
        ids, offsets = get_worker_instance(shared, Encoder).encode(
            batch["text"], end_id
        )
        frames = list(
            map(compressor.compress, np.split(ids.astype(id_type), offsets[1:-1]))
        )
        frame_sizes = list(map(len, frames))
        block_bounds = np.array(
            [
                0,
                *(
                    rows.stop
                    for rows in arrays.bounded_slices(frame_sizes, block_bytes)
                ),
            ]
        )
        frame_starts = arrays.lengths_to_offsets(frame_sizes)
        offsets_in_block = frame_starts[:-1] - np.repeat(
            frame_starts[block_bounds[:-1]], np.diff(block_bounds)
        )
        yield pa.record_batch(
            {
                "first_doc_id": batch["doc_id"]
                .take(block_bounds[:-1])
                .fill_null(-(1 << 63)),
                "last_doc_id": batch["doc_id"].take(block_bounds[1:] - 1),
                "start_in_shard": tokens_written + offsets[block_bounds[:-1]],
                "doc_ids": arrays.to_list_array(batch["doc_id"], block_bounds),
                "n_tokens": arrays.to_list_array(np.diff(offsets), block_bounds),
                "frame_offsets": arrays.to_list_array(offsets_in_block, block_bounds),
                "frames": [
                    b"".join(frames[start:end])
                    for start, end in zip(block_bounds, block_bounds[1:])
                ],
                "dictionary_sha256": [digest] * (len(block_bounds) - 1),
            }
        )
        tokens_written += len(ids)


def _decompress_documents(
    dictionary: bytes,
    id_type: str,
    wanted: Sequence[int] | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    digest = hashlib.sha256(dictionary).hexdigest()
    for batch in arrays.bounded_batches(batches, "frames"):
        for block in batch.to_pylist():
            if block["dictionary_sha256"] != digest:
                raise ValueError(
                    f"A block needs the dictionary {block['dictionary_sha256']}"
                )
            doc_ids = pa.array(block["doc_ids"], "int64")
            n_tokens = np.array(block["n_tokens"])
            indices = np.arange(len(doc_ids))
            if wanted is not None:
                indices = np.flatnonzero(pc.is_in(doc_ids, pa.array(wanted, "int64")))
            frame_bounds = [*block["frame_offsets"], len(block["frames"])]
            content = b"".join(
                decompress(block["frames"][frame_bounds[i] : frame_bounds[i + 1]])
                for i in indices
            )
            ids = np.frombuffer(content, id_type).astype(ID_TYPE)
            if len(ids) != n_tokens[indices].sum():
                raise ValueError(
                    "A block's frames do not hold the ids that its index lists"
                )
            block_start = block["shard_start"] + block["start_in_shard"]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(indices),
                    "start": block_start + arrays.lengths_to_offsets(n_tokens)[indices],
                    "n_tokens": n_tokens[indices],
                    "ids": arrays.to_binary_array(
                        ids, arrays.lengths_to_offsets(n_tokens[indices])
                    ),
                }
            )
