"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", ICML 2022)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cohortml.llm.arrays import run_start_mask
from cohortml.llm.words import mix64, rolling_hashes, split_words, hash_strings

# Size of the hash space that shingles map into and that both permutations operate on.
_UNIVERSE_SIZE = 1 << 20
_SHINGLE_BATCH_SIZE = 1024


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles, with A-Z lower-cased.

    A text shorter than ``shingle_words`` words yields a single shingle. A null text, or one without
    words, yields an empty set.
    """
    words = split_words(texts, lower=True)
    word_hashes = hash_strings(words.values)
    shingle_hashes = rolling_hashes(word_hashes, shingle_words).view(np.int64)
    for start, word_count in zip(words.offsets.tolist(), words.counts.tolist()):
        if 0 < word_count < shingle_words:
            yield rolling_hashes(
                word_hashes[start : start + word_count], word_count
            ).view(np.int64)
        else:
            shingles = np.sort(
                shingle_hashes[start : start + max(word_count - shingle_words + 1, 0)]
            )
            yield shingles[run_start_mask(shingles)]


def generate_permutations(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation that shuffles a set and the one whose circular shifts hash it."""
    rng = np.random.default_rng(seed)
    return tuple(rng.permutation(_UNIVERSE_SIZE).astype(np.int32) for _ in range(2))


class CirculantMinHash:
    """MinHash whose ``k``-th value is the minimum over a set of the second permutation shifted by ``k``.

    A shingle's hash values are therefore contiguous in one lookup table and need no further hashing.
    """

    def __init__(self, permutations: tuple[np.ndarray, np.ndarray], length: int):
        self._scatter, hash_permutation = permutations
        wrapped_permutation = np.concatenate(
            [hash_permutation, hash_permutation[: length - 1]]
        )
        self._shifts = np.lib.stride_tricks.sliding_window_view(
            wrapped_permutation, length
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        permuted = self._scatter[shingles & (_UNIVERSE_SIZE - 1)]
        signature = np.full(self._shifts.shape[1], _UNIVERSE_SIZE, np.int32)
        for start in range(0, len(permuted), _SHINGLE_BATCH_SIZE):
            hash_values = self._shifts[permuted[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(signature, hash_values.min(axis=0), out=signature)
        return signature


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return a 64-bit LSH bucket key per signature and band. Bands do not share buckets."""
    banded = signatures.astype(np.uint64).reshape(len(signatures), bands, -1)
    keys = mix64(np.arange(1, bands + 1, dtype=np.uint64))
    for row in range(banded.shape[2]):
        keys = mix64(keys ^ banded[:, :, row])
    return keys.view(np.int64)
