"""Split a batch of texts into words, and hash word n-grams."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from cohortml.llm.arrays import flatten_bytes, lengths_to_offsets, ranges, strings

# Word character classes. Both match every non-ASCII character, so they also work on UTF-8 bytes.
NON_SPACE = r"[^\x20\x09-\x0D]"
NON_PUNCTUATION = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """The words of a batch, in order. Text ``i`` maps to ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.StringArray
    offsets: np.ndarray
    byte_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def run_starts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of all n-grams of ``length`` words, and their count per text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return ranges(self.offsets[:-1], counts), counts


def split_words(
    texts: pa.Array, word_class: str = NON_SPACE, lower: bool = False
) -> Words:
    """Split each text into maximal runs of ``word_class``, optionally lowercasing A-Z first."""
    data, offsets = flatten_bytes(texts)
    content = data.tobytes().lower() if lower else data.tobytes()
    word_byte_table = bytes(
        bool(re.match(word_class, chr(byte))) for byte in range(256)
    )
    in_word = np.frombuffer(content.translate(word_byte_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = content.translate(
        None, bytes(byte for byte in range(256) if not word_byte_table[byte])
    )
    values = strings(
        np.frombuffer(word_bytes, np.uint8), lengths_to_offsets(ends - starts)
    )
    return Words(values, np.searchsorted(starts, offsets), starts)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each short string, deterministic across batches and machines."""
    data, offsets = flatten_bytes(values)
    starts, lengths = offsets[:-1], np.diff(offsets)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(lengths.astype(np.uint64))
    pending = slice(None)
    for position in range(0, _LONG_WORD_BYTES, 8):
        mask = _LOW_BYTE_MASKS[np.minimum(lengths[pending] - position, 8)]
        hashes[pending] = mix64(
            hashes[pending] ^ uint64_windows[starts[pending] + position] & mask
        )
        pending = np.flatnonzero(lengths > position + 8)
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[offsets[i] : offsets[i + 1]])
    return hashes


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each full sliding window of ``length`` elements."""
    count = max(len(hashes) - length + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(length):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes[offset : offset + count]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom permutation of the 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
