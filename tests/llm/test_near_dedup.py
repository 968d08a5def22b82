import random
from itertools import combinations

import numpy as np
import pytest

from cohortml.llm import components, set_blocks
from cohortml.llm.components import connected_components
from cohortml.llm.minhash import CirculantMinHash, generate_permutations
from cohortml.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from cohortml.llm.storage import Scratch
from cohortml.runtime import create_local_dataframe
from tests.llm.corpora import (
    documents,
    lower_ascii,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support.compare import assert_same_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def reference_connected_components(nodes, edges):
    members_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = members_by_node[a] | members_by_node[b]
        members_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in members_by_node.items()}


def reference_near_dedup(rows, shingle_size):
    def build_shingles(words):
        starts = range(max(len(words) - shingle_size, 0) + 1)
        return {tuple(words[i : i + shingle_size]) for i in starts if words}

    shingles = {
        doc_id: build_shingles(tokenize_words(lower_ascii(text)))
        for doc_id, text in rows
    }
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if left
        and 5 * (overlap := len(left & right)) >= 4 * (len(left) + len(right) - overlap)
    ]
    component_ids = reference_connected_components(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_signature_uses_circulant_permutation_and_estimates_jaccard():
    initial_permutation, hash_permutation = permutations = generate_permutations(seed=3)
    hasher = CirculantMinHash(permutations, 1024)
    items = np.random.default_rng(0).choice(
        len(initial_permutation), 3_000, replace=False
    )
    left = hasher.signature(items[:2_400])
    right = hasher.signature(items[600:])
    permuted = initial_permutation[items[:2_400]]
    assert left[:5].tolist() == [
        np.roll(hash_permutation, -k)[permuted].min() for k in range(5)
    ]
    assert (left == right).mean() == pytest.approx(0.6, abs=0.05)


@pytest.mark.parametrize("rows_per_band, block", [(5, 500_000), (1, 6_000)])
def test_clusters_match_brute_force_with_large_lsh_buckets(
    spark, monkeypatch, rows_per_band, block
):
    monkeypatch.setattr(set_blocks, "BLOCK_WEIGHT", block)
    monkeypatch.setattr(set_blocks, "_COLUMNS_AT_ONCE", 50)
    base = random_text(1, 90)
    passage = random_text(2, 70)
    chain = random_text(3, 400).split()
    texts = [mutate_text(base, seed, seed % 6) for seed in range(90)]
    texts += [f"{passage} {random_text(100 + n, n)}" for n in range(40)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 9)]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -20))
    result = near_duplicates(
        documents(spark, rows), SimilarityConfig(4, rows=rows_per_band)
    )
    assert_same_rows(result.select(*RESULT_COLUMNS), reference_near_dedup(rows, 4))


def test_inclusive_threshold_and_edge_case_texts(spark):
    words = random_text(5, 14, 10**6).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:12])), (3, " ".join(words[3:]))]
    rows += [(4, "Two\nWORDS"), (5, "two words"), (6, "É"), (7, "é")]
    rows += edge_case_documents() + edge_case_documents(first_id=9_500)
    df = with_conflicting_columns(
        documents(spark, rows), "kept", "component_id", "bucket"
    )
    result = near_duplicates(df).select(*RESULT_COLUMNS).collect()
    assert_same_rows(result, reference_near_dedup(rows, 5))
    assert {row.doc_id: row.component_id for row in result if row.doc_id < 4} == {
        1: 1,
        2: 1,
        3: 3,
    }


def test_handles_null_and_duplicate_ids(spark):
    text = random_text(1, 30)
    rows = [(None, text), (1, text), (1, text), (2, text), (2, "short"), (3, None)]
    df = with_conflicting_columns(documents(spark, rows), "kept")
    duplicate_id_rows = [(1, 26, 1, True), (2, 26, 1, False)] * 2
    expected = [(None, None, None, True), (3, 0, 3, True), *duplicate_id_rows]
    assert_same_rows(near_duplicates(df).select(*RESULT_COLUMNS), expected)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(None, text), (1, text), (3, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert not near_duplicates(documents(spark, [])).collect()


def test_connected_components_of_path_and_star_graphs_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 60)
    nodes = random.Random(0).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *[(nodes[200], leaf) for leaf in nodes[201:]],
    ]
    with Scratch(spark, "test") as scratch:
        actual = connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint"), scratch
        )
        assert_same_rows(
            actual, reference_connected_components(set(sum(edges, ())), edges).items()
        )
