"""Encode and decode batches of text on the executors, using a ``tokenizers`` tokenizer file.

In byte-level BPE, a token never spans the boundary from non-whitespace to whitespace. Texts are
split at these boundaries into roughly word-sized chunks, and each worker caches the encoded chunks.
"""

import json
import os
from collections.abc import Callable, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, decoders
from tokenizers.pre_tokenizers import ByteLevel

from cohortml.llm import arrays
from cohortml.llm.words import hash_strings

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Token ids in binary columns are little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Per-worker chunk cache limits, and the maximum number of chunks converted per call.
_CACHE_BYTES = 64 << 20
_CACHE_SLOTS = 1 << 22
_CHUNK_BATCH_SIZE = 1024

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_IS_UNICODE_SPACE_END_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None, special_tokens: Sequence[str] = ()
) -> Broadcast:
    """Broadcast a tokenizer, adding ``special_tokens`` and disabling truncation and padding.

    Post-processing is also disabled. ``path`` defaults to ``DEFAULT_TOKENIZER`` in
    ``$TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens(list(special_tokens))
    definition = json.loads(tokenizer.to_str())
    definition |= {"truncation": None, "padding": None, "post_processor": None}
    return spark.sparkContext.broadcast(
        {
            "definition": json.dumps(definition),
            "byte_level": _is_plain_byte_bpe(definition),
        }
    )


def get_worker_instance(tokenizer_bc: Broadcast, factory: Callable):
    """Return ``factory(tokenizer_bc)``, cached per Python worker for the broadcast's lifetime."""
    instances = tokenizer_bc.value.setdefault("tools", {})
    if factory.__name__ not in instances:
        instances[factory.__name__] = factory(tokenizer_bc)
    return instances[factory.__name__]


def load_tokenizer(tokenizer_bc: Broadcast) -> Tokenizer:
    return Tokenizer.from_str(tokenizer_bc.value["definition"])


class ChunkCache:
    """Convert texts to bytes by memoizing a per-chunk function and concatenating its results."""

    def __init__(self, convert: Callable[[pa.StringArray], pa.BinaryArray]):
        self._convert = convert
        self._chunks = pa.array([""])
        self._results = pa.array([b""])
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)

    def apply(self, texts: pa.Array) -> pa.BinaryArray:
        data, offsets = arrays.flatten_bytes(texts)
        chunk_offsets = _chunk_offsets(data, offsets)
        chunks = arrays.strings(data, chunk_offsets).dictionary_encode()
        entries = self._entries(chunks.dictionary)
        results, result_offsets = arrays.flatten_bytes(
            self._results.take(entries).take(chunks.indices)
        )
        # Evict the newer half of the cache, since frequent chunks tend to be inserted early.
        while self._chunks.nbytes + self._results.nbytes > _CACHE_BYTES:
            half = len(self._chunks) // 2
            self._chunks, self._results = self._chunks[:half], self._results[:half]
        return arrays.to_binary_array(
            results, result_offsets[np.searchsorted(chunk_offsets, offsets)]
        )

    def _entries(self, chunks: pa.StringArray) -> np.ndarray:
        """Look up each distinct chunk's cache index by hash, inserting a new entry on a miss."""
        slots = hash_strings(chunks) % _CACHE_SLOTS
        entries = np.minimum(self._slots[slots], len(self._chunks) - 1)
        misses = np.flatnonzero(pc.not_equal(self._chunks.take(entries), chunks))
        # Sort the misses so that adjacent chunks can reuse the work done on a common prefix.
        misses = misses[pc.sort_indices(chunks.take(misses))]
        self._slots[slots[misses]] = entries[misses] = len(self._chunks) + np.arange(
            len(misses)
        )
        new_chunks = chunks.take(misses)
        batches = (
            new_chunks[i : i + _CHUNK_BATCH_SIZE]
            for i in range(0, len(new_chunks), _CHUNK_BATCH_SIZE)
        )
        self._results = pa.concat_arrays([self._results, *map(self._convert, batches)])
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        return entries


class Encoder:
    """Batch encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_bc: Broadcast):
        # Spark already runs one task per core, so avoid oversubscribing the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = load_tokenizer(tokenizer_bc)
        self._token_bytes = _token_bytes(self._tokenizer)
        self._cache = (
            ChunkCache(self._encode_chunks)
            if tokenizer_bc.value["byte_level"]
            else None
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, with ``end_id`` after each text.

        Null texts are treated as empty.
        """
        encoded = self._cache.apply(texts) if self._cache else self._encode_whole(texts)
        data, offsets = arrays.flatten_bytes(encoded)
        offsets = offsets // ID_TYPE.itemsize
        return np.insert(data.view(ID_TYPE), offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def encode_with_offsets(
        self, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids, the per-text offsets, and each token's span.

        Spans are code point positions in the concatenated texts. If a code point is split across
        several tokens, each of their spans covers it, matching the ``tokenizers`` offsets.
        """
        if not self._cache:
            return self._library_offsets(texts)
        text_array = pa.array(texts, pa.string())
        encoded, offsets = arrays.flatten_bytes(self._cache.apply(text_array))
        ids = encoded.view(ID_TYPE)
        data, _ = arrays.flatten_bytes(text_array)
        cumulative_chars = np.cumsum((data & 0xC0) != 0x80)
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        spans = np.stack(
            [
                cumulative_chars[token_offsets[:-1]] - 1,
                cumulative_chars[token_offsets[1:] - 1],
            ],
            axis=1,
        )
        return ids, offsets // ID_TYPE.itemsize, spans

    def _library_offsets(
        self, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch(texts, add_special_tokens=False)
        lengths = np.fromiter(map(len, encodings), np.int64)
        ids = np.fromiter(chain.from_iterable(enc.ids for enc in encodings), ID_TYPE)
        spans = np.fromiter(
            chain.from_iterable(enc.offsets for enc in encodings), (np.int64, 2)
        )
        text_starts = np.repeat(
            arrays.lengths_to_offsets(list(map(len, texts)))[:-1], lengths
        )
        return ids, arrays.lengths_to_offsets(lengths), spans + text_starts[:, None]

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.BinaryArray:
        """Concatenate chunks where tokens cannot merge, encode, and split again by byte offset."""
        data, offsets = arrays.flatten_bytes(chunks)
        required_splits = np.setdiff1d(
            offsets, _chunk_offsets(data, []), assume_unique=True
        )
        encoded, _ = arrays.flatten_bytes(
            self._encode_whole(arrays.strings(data, required_splits))
        )
        ids = encoded.view(ID_TYPE)
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        return arrays.to_binary_array(ids, np.searchsorted(token_offsets, offsets))

    def _encode_whole(self, texts: pa.Array) -> pa.BinaryArray:
        texts = texts.fill_null("").to_pylist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(enc.ids for enc in encodings), ID_TYPE)
        return arrays.to_binary_array(
            ids, arrays.lengths_to_offsets(list(map(len, encodings)))
        )


class Decoder:
    """Batch decoder that exactly matches ``Tokenizer.decode(ids, skip_special_tokens=False)``."""

    def __init__(self, tokenizer_bc: Broadcast):
        self._tokenizer = load_tokenizer(tokenizer_bc)
        is_byte_level = isinstance(self._tokenizer.decoder, decoders.ByteLevel)
        self._contents = _build_token_bytes(self._tokenizer) if is_byte_level else None

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode the ``ids`` between each pair of consecutive offsets into one text."""
        if self._contents is None:
            sequences = (ids[start:end].tolist() for start, end in pairwise(offsets))
            return [
                self._tokenizer.decode(seq, skip_special_tokens=False)
                for seq in sequences
            ]
        clipped_ids = np.minimum(ids, len(self._contents) - 1)
        data, token_offsets = arrays.flatten_bytes(self._contents.take(clipped_ids))
        texts = arrays.to_binary_array(data, token_offsets[offsets]).to_pylist()
        return [text.decode(errors="replace") for text in texts]


def _build_token_bytes(tokenizer: Tokenizer) -> pa.BinaryArray:
    """Build the id-to-bytes table of a byte-level vocabulary, with an empty entry for unknown ids.

    The empty entry comes last. In the vocabulary, printable bytes represent themselves, and the
    rest are mapped in order to code points starting at U+0100.
    """
    char_to_byte = {char: ord(char) for char in ByteLevel.alphabet() if ord(char) < 256}
    unprintable = [byte for byte in range(256) if chr(byte) not in char_to_byte]
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(unprintable)}
    vocabulary = tokenizer.get_vocab()
    alphabet = set(char_to_byte)
    id_to_bytes = [b""] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        is_byte_encoded = alphabet.issuperset(token)
        id_to_bytes[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_encoded else token.encode()
        )
    return pa.array(id_to_bytes, pa.binary())


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length by id. Byte-level vocabularies use one character per byte."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(added_token.content.encode())
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Split between texts, and before each space or newline known to follow non-whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    is_boundary[multibyte_ends + 1] = ~_IS_UNICODE_SPACE_END_BYTE[
        data[multibyte_ends - 1]
    ]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_bpe(definition: dict) -> bool:
    """Return whether this is a byte-level BPE that encodes chunks independently of context."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(model.get(name) for name in unsupported_options)
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in definition["added_tokens"]
        )
        and not any(token["single_word"] for token in definition["added_tokens"])
    )
