"""An FM-index over one shard of texts, with searches vectorized across all query texts.

The index stores the Burrows-Wheeler transform as a bit-packed wavelet tree instead of the original
texts. Matching statistics follow Ohlebusch, Gog and Kuegel (SPIRE 2010): extend a match to the
left by backward search, and fall back to the enclosing LCP interval when that fails.
"""

import numpy as np

from cohortml.llm.arrays import run_start_mask, lengths_to_offsets

_SEPARATOR = 0
_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class FMIndex:
    """Indexes texts of symbols from 0 to ``alphabet - 1``. Each text has an integer owner ID.

    Build time is proportional to the common prefix lengths of adjacent suffixes, so the index is
    best suited to many short texts.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        owner_ids: np.ndarray,
        alphabet: int,
    ):
        text = np.insert(symbols + 1, offsets[1:], _SEPARATOR)
        suffix_array = _build_suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1], alphabet + 1)
        self._owners = _RangeMinimumQuery(
            np.repeat(owner_ids, np.diff(offsets) + 1)[suffix_array]
        )
        self._shared = _build_lcp_array(text, suffix_array)
        self._interval_start = _previous_smaller_indices(self._shared)
        self._interval_end = (
            self._size - _previous_smaller_indices(self._shared[::-1])[::-1]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        query_ids: np.ndarray,
        threshold: int = 1,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each query position.

        ``query_ids`` holds each query text's owner ID, and only indexed texts with a smaller owner
        ID can match. Lengths below ``threshold`` are returned as 0, which lets the search stop
        early on a text once no remaining match can reach the threshold.
        """
        lengths = np.zeros(len(symbols), np.int64)
        starts, position = offsets[:-1], offsets[1:] - 1
        match_len, low = np.zeros_like(starts), np.zeros_like(starts)
        high = low + self._size
        while True:
            remaining = position - starts + 1
            active = np.flatnonzero(
                (remaining > 0) & (remaining + match_len >= threshold)
            )
            if not len(active):
                return np.where(lengths >= threshold, lengths, 0)
            starts, position, query_ids, match_len, low, high = (
                state[active]
                for state in (starts, position, query_ids, match_len, low, high)
            )
            next_interval = self._transform.last_to_first(
                symbols[position] + 1, np.stack([low, high])
            )
            can_extend = self._owners.any_below(*next_interval, query_ids)
            lengths[position[can_extend]] = match_len[can_extend] + 1
            position = position - (can_extend | (match_len == 0))
            boundary = np.where(self._shared[low] >= self._shared[high], low, high)
            match_len = np.where(can_extend, match_len + 1, self._shared[boundary])
            low = np.where(can_extend, next_interval[0], self._interval_start[boundary])
            high = np.where(can_extend, next_interval[1], self._interval_end[boundary])


class WaveletTree:
    """A balanced, pointerless wavelet tree: one packed bit vector per level, with rank counts.

    The levels are laid out as a wavelet matrix that splits on the least significant bit first. This
    puts the leaves in symbol order, so one traversal computes the full last-to-first (LF) mapping.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self._levels = []
        for level in range((alphabet - 1).bit_length()):
            bits = (symbols & (1 << level)) != 0
            words = np.packbits(
                np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
            )
            words = words.view("<u8")
            word_ranks = lengths_to_offsets(np.bitwise_count(words))
            self._levels.append((words, word_ranks, len(bits) - word_ranks[-1]))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def last_to_first(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the count of all smaller symbols plus equal ones before a row."""
        for level, (words, word_ranks, n_zeros) in enumerate(self._levels):
            word_idx = rows >> 6
            n_ones = word_ranks[word_idx] + np.bitwise_count(
                words[word_idx] & _LOW_BIT_MASKS[rows & 63]
            )
            rows = rows - n_ones
            rows += (n_zeros + n_ones - rows) * (symbols >> level & 1)
        return rows


class _RangeMinimumQuery:
    """A bottom-up segment tree in which each level holds the pairwise minima of the one below."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def any_below(
        self, low: np.ndarray, high: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return whether each half-open range contains a value below its bound."""
        found = np.zeros(len(low), bool)
        active = np.flatnonzero(low < high)
        low, high = low[active], high[active]
        for values in self._levels:
            is_below = np.minimum(values[low], values[high - 1]) < bounds[active]
            found[active] = is_below
            low, high = (low + 1) >> 1, high >> 1
            unresolved = np.flatnonzero(~is_below & (low < high))
            if not len(unresolved):
                break
            active = active[unresolved]
            low = low[unresolved]
            high = high[unresolved]
        return found


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Separators sort first, in order of position."""
    is_separator = text == _SEPARATOR
    ranks = np.where(
        is_separator, np.cumsum(is_separator), text + np.int64(is_separator.sum())
    )
    prefix_len = 1
    while True:
        keys = ranks << 32
        keys[:-prefix_len] |= ranks[prefix_len:]
        order = np.argsort(keys)
        is_new_key = run_start_mask(keys[order])
        if is_new_key.all():
            return order
        ranks[order] = np.cumsum(is_new_key)
        prefix_len *= 2


def _build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each sorted suffix's common prefix length with its predecessor, plus a trailing 0."""
    lcp = np.zeros(len(text) + 1, np.int32)
    rows = np.arange(1, len(text))
    left = suffix_array[:-1]
    right = suffix_array[1:]
    while len(rows):
        symbols = text[left]
        matching = np.flatnonzero((symbols == text[right]) & (symbols != _SEPARATOR))
        rows = rows[matching]
        left = left[matching] + 1
        right = right[matching] + 1
        lcp[rows] += 1
    return lcp


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each previous smaller value, or 0 for zeros. ``values[0]`` must be 0."""
    previous = np.where(values > 0, np.arange(len(values), dtype=np.int32) - 1, 0)
    unresolved = np.flatnonzero(values)
    while len(unresolved):
        unresolved = unresolved[values[previous[unresolved]] >= values[unresolved]]
        previous[unresolved] = previous[previous[unresolved]]
    return previous
