import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortml.llm import arrays
from cohortml.llm.words import NON_PUNCTUATION, NON_SPACE, split_words, hash_strings
from tests.llm.corpora import lower_ascii

TEXTS = st.lists(
    st.none() | st.text("aB_-é日🙂\x00\x1f\u00a0 \t\n", max_size=60), max_size=8
)


@settings(deadline=None)
@given(TEXTS, st.sampled_from([NON_SPACE, NON_PUNCTUATION]))
def test_split_words_matches_regex(texts, word_class):
    words = split_words(
        pa.array(["skipped", *texts], pa.string())[1:], word_class, lower=True
    )
    expected = [re.findall(f"{word_class}+", lower_ascii(text)) for text in texts]
    assert arrays.to_list_array(words.values, words.offsets).to_pylist() == expected


def test_word_hashes_are_distinct_and_order_independent():
    distinct_words = [
        "a" * length + suffix for length in range(1, 70) for suffix in ("", "b", "\x00")
    ]
    forward, backward = (
        hash_strings(pa.array(words))
        for words in (distinct_words, distinct_words[::-1])
    )
    assert len(set(forward)) == len(distinct_words)
    assert list(forward) == list(backward[::-1])


def test_only_single_item_slices_exceed_limit():
    slices = arrays.bounded_slices([3, 3, 50, 0, 4, 4], limit=7)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 5), (5, 6)]


def test_merges_overlapping_but_not_adjacent_spans():
    starts, ends = arrays.merge_spans(np.array([9, 0, 1, 5]), np.array([10, 5, 2, 7]))
    assert list(zip(starts, ends)) == [(0, 5), (5, 7), (9, 10)]
