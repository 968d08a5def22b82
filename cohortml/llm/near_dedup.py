"""Cluster near-duplicate documents with circulant MinHash, LSH banding and exact Jaccard checks.

Buckets are neither capped in size nor expanded into all their pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket's members are compared with its most central member, which resolves groups of
   duplicates.
3. Buckets that still span several connected components are grouped by their largest component.
   Members outside that component are compared with the whole group, in blocks of full shingle sets.
4. Groups with many such members are pruned first, dropping members that share too few shingles with
   other components to reach the threshold. This clears hot buckets caused by a common passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    max_by,
    struct,
)

from cohortml.llm import arrays
from cohortml.llm.components import connected_components
from cohortml.llm.documents import DOCUMENT_KEY, select_keyed_texts
from cohortml.llm.minhash import (
    CirculantMinHash,
    band_keys,
    generate_permutations,
    shingle_sets,
)
from cohortml.llm.set_blocks import count_blocks, link_in_blocks
from cohortml.llm.storage import Scratch, keep

_SIGNATURE_SCHEMA = "doc_id bigint, text_hash bigint, size bigint, set_digest binary, buckets array<bigint>"
_SET_SCHEMA = "doc_id bigint, size bigint, shingles array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold for linking documents, and LSH parameters for candidate generation.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** rows) ** bands``. With
    the defaults, this false negative rate is three in a million at 0.8, and lower at higher
    similarities. A lower threshold needs fewer rows.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                f"Counts must be positive and the threshold in (0, 1]: {self}"
            )

    def reached(self, intersection_size, size, other_size):
        """Return whether two sets meet the Jaccard threshold. Accepts columns or arrays."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        numerator = ratio.numerator
        denominator = ratio.denominator
        return (
            intersection_size * (numerator + denominator)
            >= (size + other_size) * numerator
        )


def near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept``, replacing existing columns of those names.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    kept. Null and empty texts have no shingles and never match. Rows that share a ``doc_id`` count
    as one document, represented by the text with the most shingles. Rows with a null id are
    excluded from matching: they are kept, and their other output columns are null.
    """
    groups = _find_duplicate_groups(documents, similarity).hint("shuffle_hash")
    joined = documents.drop("n_shingles", "component_id").join(groups, "doc_id", "left")
    return joined.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicates and deduplicate on ``doc_id`` and ``text``, preserving all columns."""
    duplicates = (
        _find_duplicate_groups(documents, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    is_duplicate = documents["doc_id"] == duplicates["doc_id"]
    retained = documents.join(
        duplicates.hint("shuffle_hash"), is_duplicate, "left_anti"
    )
    return retained.dropDuplicates(["doc_id", "text"])


def _find_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document with a non-null id."""
    spark = documents.sparkSession
    texts = select_keyed_texts(documents).filter("doc_id IS NOT NULL")
    permutations = spark.sparkContext.broadcast(generate_permutations(similarity.seed))
    with Scratch(spark, "near-dedup") as scratch:
        signatures = texts.mapInArrow(
            partial(_compute_signatures, similarity, permutations), _SIGNATURE_SCHEMA
        )
        largest_set = F.max(struct("size", "text_hash", "set_digest", "buckets")).alias(
            "text"
        )
        signatures = scratch.write(
            signatures.groupBy("doc_id").agg(largest_set).select("doc_id", "text.*")
        )
        first_document = F.min(struct(*DOCUMENT_KEY, "buckets")).alias("first")
        representatives = (
            signatures.filter("size > 0").groupBy("set_digest").agg(first_document)
        )
        representatives = scratch.write(representatives.select("set_digest", "first.*"))
        components = _cluster_candidates(representatives, texts, similarity, scratch)
        nodes = representatives.select("set_digest", col("doc_id").alias("node"))
        groups = signatures.join(
            nodes.join(components, "node", "left"), "set_digest", "left"
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component", "node", "doc_id").alias("component_id"),
        )
        return keep(groups, "near-duplicates")


def _cluster_candidates(
    representatives: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return the connected components of ``representatives``, using verified matches as edges."""
    members = _find_shared_buckets(representatives, scratch)
    candidates = representatives.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    candidate_texts = texts.join(
        candidates.hint("shuffle_hash"), list(DOCUMENT_KEY), "left_semi"
    ).distinct()
    sets = scratch.write(
        candidate_texts.mapInArrow(
            partial(_compute_shingle_sets, similarity.shingle_words), _SET_SCHEMA
        )
    )
    centre_edges = scratch.write(
        _link_to_bucket_centres(members, sets, similarity, scratch)
    )
    components = connected_components(centre_edges, scratch)

    group_members = _find_cross_component_members(members, components, scratch)
    group_members = scratch.write(group_members.join(sets.drop("shingles"), "doc_id"))
    if group_members.isEmpty():
        return components
    large_groups = count_blocks(group_members).filter("outer_blocks > 1")
    if not large_groups.isEmpty():
        prunable = _find_prunable_members(
            group_members.join(large_groups, "group", "left_semi"),
            sets,
            similarity,
            scratch,
        )
        group_members = scratch.write(
            group_members.join(prunable, ["group", "doc_id"], "left_anti")
        )
    block_edges = scratch.write(link_in_blocks(group_members, sets, similarity.reached))
    return connected_components(components.toDF("a", "b").union(block_edges), scratch)


def _find_shared_buckets(representatives: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and bucket size (``crowd``) for buckets with multiple members."""
    members = representatives.select("doc_id", explode("buckets").alias("bucket"))
    bucket_sizes = (
        members.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    return scratch.write(scratch.join_summary(members, bucket_sizes, "bucket"))


def _link_to_bucket_centres(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return verified edges (``a``, ``b``) from each bucket's members to its centre.

    The centre is the member whose buckets have the largest total size. Its shingle set is joined
    last to avoid shuffling many copies of it.
    """
    centrality = members.groupBy("doc_id").agg(F.sum("crowd").alias("centrality"))
    centre = max_by("doc_id", struct("centrality", "doc_id")).alias("b")
    centres = members.join(centrality, "doc_id").groupBy("bucket").agg(centre)
    pairs = scratch.join_summary(members, centres, "bucket").selectExpr(
        "doc_id AS a", "b"
    )
    pairs_with_sets = (
        pairs.filter("a != b")
        .distinct()
        .join(sets.toDF("a", "a_size", "a_set"), "a")
        .join(sets.toDF("b", "b_size", "b_set"), "b")
    )
    intersection_size = F.size(array_intersect("a_set", "b_set")).cast("long")
    is_match = similarity.reached(intersection_size, col("a_size"), col("b_size"))
    return pairs_with_sets.filter(is_match).select("a", "b")


def _find_cross_component_members(
    members: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return ``group``, ``doc_id`` and ``component`` for members of buckets that span components."""
    labelled_members = (
        members.filter("crowd > 2")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", coalesce("component", "doc_id"))
    )
    component_counts = labelled_members.groupBy("bucket", "component").count()
    largest_component = max_by("component", struct("count", "component")).alias("group")
    mixed_buckets = (
        component_counts.groupBy("bucket")
        .agg(largest_component, count("*").alias("parts"))
        .filter("parts > 1")
    )
    group_members = scratch.join_summary(labelled_members, mixed_buckets, "bucket")
    return group_members.select("group", "doc_id", "component").distinct()


def _find_prunable_members(
    group_members: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return members that share too few shingles with other components to reach the threshold."""
    member_shingles = sets.join(
        group_members.select("doc_id", "component").distinct(), "doc_id"
    ).select("doc_id", "component", "size", explode("shingles").alias("shingle"))
    shingle_flags = member_shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("spread")
    )
    shared_shingles = scratch.join_summary(
        member_shingles, shingle_flags.filter("spread"), "shingle"
    )
    can_reach_threshold = similarity.reached(col("count"), col("size"), col("count"))
    candidates = (
        shared_shingles.groupBy("doc_id", "size").count().filter(can_reach_threshold)
    )
    return group_members.join(candidates, "doc_id", "left_anti")


def _compute_signatures(
    similarity: SimilarityConfig,
    permutations: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    hasher = CirculantMinHash(permutations.value, similarity.bands * similarity.rows)
    for batch in arrays.bounded_batches(batches):
        sets = list(shingle_sets(batch["text"], similarity.shingle_words))
        bucket_keys = band_keys(
            np.stack([hasher.signature(shingles) for shingles in sets]),
            similarity.bands,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "size": [len(shingles) for shingles in sets],
                "set_digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "buckets": arrays.to_list_array(
                    bucket_keys.ravel(), np.arange(len(sets) + 1) * similarity.bands
                ),
            }
        )


def _compute_shingle_sets(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.bounded_batches(batches):
        sets = list(shingle_sets(batch["text"], shingle_words))
        sizes = list(map(len, sets))
        shingles = arrays.to_list_array(
            np.concatenate(sets), arrays.lengths_to_offsets(sizes)
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "size": sizes, "shingles": shingles}
        )
